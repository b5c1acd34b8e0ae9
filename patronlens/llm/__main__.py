"""CLI entry point for the corpus jobs: ``python -m patronlens.llm JOB DATA_DIR OUTPUT_DIR [--option VALUE ...]``."""

from patronlens.cli import discover_jobs, main
from patronlens.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
