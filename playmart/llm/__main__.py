from playmart.llm import queries
from playmart.query import main

if __name__ == "__main__":
    main(modules=[queries], program="python -m playmart.llm")
