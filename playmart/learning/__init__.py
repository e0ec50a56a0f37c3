"""Models trained on the event log and song catalog. None trains on data after its cutoff."""
