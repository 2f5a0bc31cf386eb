"""Run the end-to-end pipeline, from the API to the marts, in dependency order."""

from datetime import datetime
from functools import partial

from bestiary.jobs.ingest import Loader
from bestiary.jobs.layers import create_layers, rebuild_gold, rebuild_silver
from bestiary.jobs.run_log import RunLog
from bestiary.sources.api import Api
from bestiary.sources.warehouse import Warehouse


def run_warehouse(
    warehouse: Warehouse, api: Api, run_time: datetime, strict: bool = False
) -> list[str]:
    """Run the five loads and both rebuilds, stopping at the first failure; return the names of the jobs that ran.

    Completed jobs are recorded in the warehouse's run log, keyed by `run_time`. Rerunning with the same
    `run_time` resumes from the first incomplete job.
    """
    loader = Loader(warehouse, api, run_time, strict)
    jobs = {
        "index": loader.load_index,
        "details": loader.load_details,
        "species": loader.load_species,
        "relations": loader.load_relations,
        "chains": loader.load_chains,
        "silver": partial(rebuild_silver, warehouse),
        "gold": partial(rebuild_gold, warehouse),
    }
    create_layers(warehouse)
    run_log = RunLog(warehouse, run_time)
    return [name for name, job in jobs.items() if run_log.run_once(name, job)]
