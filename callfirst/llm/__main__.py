"""Run a corpus job with ``python -m callfirst.llm JOB ...``, or pass this file to ``spark-submit``."""

from callfirst.cli import main
from callfirst.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, purpose="Prepare text corpora on Spark.")
