"""Entry point for running the corpus commands with ``python -m wardwatch.llm``."""

from wardwatch.cli.main import discover_jobs, main
from wardwatch.llm import commands

if __name__ == "__main__":
    main(jobs=discover_jobs(commands), program="wardwatch.llm")
