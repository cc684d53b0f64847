"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``sql/<job>.sql`` file states in plain SQL what the job of the same name returns,
over the input tables registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


# Jobs that compute the same table as another job by a different route (a stream, an
# incremental refresh) share its reference SQL.
SAME_RESULT = {
    "stream_monthly_downloads": "rollup_monthly_downloads",
    "refresh_monthly_downloads": "rollup_monthly_downloads",
    "stream_installer_breakdown": "rollup_installer_breakdown",
    "stream_monthly_stars": "rollup_monthly_stars",
    "refresh_monthly_stars": "rollup_monthly_stars",
    "stream_top_n_from_log": "top_n_from_log",
    "incremental_replay_downloads": "replay_downloads",
}


def available() -> list[str]:
    folder = resources.files("adoptlens.plans") / "sql"
    own = {p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")}
    return sorted(own | {job for job, other in SAME_RESULT.items() if other in own})


def sql_for(job: str) -> str:
    name = SAME_RESULT.get(job, job)
    return (resources.files("adoptlens.plans") / "sql" / f"{name}.sql").read_text()
