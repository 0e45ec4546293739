"""Run a corpus job: ``python -m tablewright.llm <job> --data-dir ... --output-dir ...``."""

from tablewright import cli
from tablewright.llm import jobs

COMMANDS = {
    **cli.discover_jobs([jobs]),
    "store_in_shards": jobs.store_in_shards,
    "reshard_documents": jobs.reshard_documents,
}

if __name__ == "__main__":
    cli.main(offered=COMMANDS)
