"""CLI entry point for the corpus jobs: ``python -m gleanery.llm JOB DATA_DIR``."""

import inspect

from gleanery.cli import main
from gleanery.llm import jobs

CORPUS_JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job is not jobs.read_corpus
    and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
}

if __name__ == "__main__":
    main(jobs=CORPUS_JOBS)
