"""Run a corpus job: ``python -m crosstally.llm <job> <corpus folder> [options]``."""

from crosstally.cli import main
from crosstally.llm import jobs

JOBS = (
    jobs.toxicity_scores,
    jobs.quality_scores,
    jobs.secret_report,
    jobs.blocked_pages,
    jobs.exact_duplicates,
    jobs.near_duplicates,
    jobs.benchmark_contamination,
    jobs.token_round_trip,
    jobs.shard_plan,
    jobs.archive_round_trip,
)

if __name__ == "__main__":
    main(commands={job.__name__: job for job in JOBS})
