"""The command line for the corpus queries: ``python -m tradelens.llm QUERY CORPUS_DIR [options]``."""

from tradelens.cli import main
from tradelens.jobs import discover_jobs
from tradelens.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries, "corpus_dir"))
