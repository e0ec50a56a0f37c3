"""Artist graph analytics: co-listening, entity resolution and centrality."""
