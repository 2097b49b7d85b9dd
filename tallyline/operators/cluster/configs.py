"""Parse each run's startup configuration."""

from pyspark.sql import DataFrame

from tallyline.functions.columns import normalize_label
from tallyline.operators.keyed import last_per_key
from tallyline.operators.parsing import parse_json_object

_DOCUMENT_SHAPE = {
    "workers": [{"worker_id": "bigint", "slots": "bigint", "port": "bigint"}]
}


def get_configured_workers(configs: DataFrame) -> DataFrame:
    """Return one row per run and worker, with ``config_id``, ``slots`` and ``port``.

    Duplicate entries for a worker resolve to the last one in the latest document; fields are not merged.
    """
    entries = (
        _parse_configs(configs)
        .selectExpr(
            "run_id", "config_id", "posexplode(document.workers) AS (place, entry)"
        )
        .selectExpr(
            "run_id",
            "entry.worker_id",
            "config_id",
            "place",
            "entry.slots",
            "entry.port",
        )
        .filter("worker_id IS NOT NULL")
    )
    return last_per_key(entries, ["run_id", "worker_id"], ["config_id", "place"]).drop(
        "place"
    )


def get_worker_slots(configs: DataFrame) -> DataFrame:
    """Return the configured ``slots`` per run and worker, or null if unspecified."""
    return get_configured_workers(configs).select("run_id", "worker_id", "slots")


def unreadable_configs(configs: DataFrame) -> DataFrame:
    """Return the configs that are not a JSON object with a list of workers."""
    return _parse_configs(configs).filter("document.workers IS NULL").drop("document")


def get_run_placements(configs: DataFrame) -> DataFrame:
    """Return the normalized ``placement`` rule, which may be null, from each run's latest config."""
    placements = configs.selectExpr(
        "run_id", "config_id", f"{normalize_label('placement')} AS placement"
    )
    return last_per_key(placements, ["run_id"], ["config_id"]).drop("config_id")


def _parse_configs(configs: DataFrame) -> DataFrame:
    return parse_json_object(configs, "config_text", _DOCUMENT_SHAPE, "document")
