"""Job registry for the command line: job name -> function(spark, data_dir)."""

from __future__ import annotations

from cinesift.plans import (activity_jobs, analytics_jobs, catalog_jobs, cleaning_jobs,
                            model_jobs, ranking_jobs)


def _jobs(module) -> dict:
    return {name[:-4]: getattr(module, name) for name in dir(module) if name.endswith("_job")}


JOBS = {}
for _m in (activity_jobs, analytics_jobs, catalog_jobs, cleaning_jobs, model_jobs, ranking_jobs):
    JOBS.update(_jobs(_m))
