"""Monthly uses, customers and revenue, refreshed incrementally for late-arriving deal uses.

Distinct customer counts are not additive, so each affected month is recomputed from its raw rows.
Imported tables are partitioned by month, in which case no other month is scanned. The new totals are
appended as a revision, and the mart is a view of each month's latest revision. A revision is identified
by a hash of the raw table's batch names, which shows whether the mart has processed every batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from retail_marts.operators.cleaning import conform_columns_sql
from retail_marts.operators.deals import monthly_totals
from retail_marts.sources.warehouse import Warehouse

DEAL_USES = "raw.deal_uses"
REVISIONS = "staging.monthly_revisions"
MONTHLY_TOTALS = "mart.monthly_totals"


def refresh_monthly_totals(warehouse: Warehouse) -> None:
    """Recompute all months, unless the mart is already up to date with the raw table."""
    state_hash = _state(warehouse.batches(DEAL_USES))
    if not _is_state_processed(warehouse, state_hash):
        warehouse.replace(
            REVISIONS, _build_revision(warehouse.table(DEAL_USES), 0), source=state_hash
        )
        latest_exprs = ", ".join(
            f"max_by({name}, revision) AS {name}"
            for name in ("uses", "customers", "revenue")
        )
        query = f"SELECT month, {latest_exprs} FROM {warehouse.identifier(REVISIONS)} GROUP BY month"
        warehouse.define_view(MONTHLY_TOTALS, query)


def refresh_months(
    warehouse: Warehouse, batch: str, months: Sequence[date | None]
) -> None:
    """Recompute the months in an appended batch, or run a full refresh if the raw table has other changes too."""
    batches = warehouse.batches(DEAL_USES)
    if _is_state_processed(
        warehouse, _state(name for name in batches if not name.endswith(batch))
    ):
        revision = _build_revision(
            warehouse.months(DEAL_USES, "date", months),
            len(warehouse.batches(REVISIONS)),
        )
        warehouse.append(REVISIONS, revision, _state(batches))
    else:
        refresh_monthly_totals(warehouse)


def _state(batches: Iterable[str]) -> str:
    return hashlib.sha256(" ".join(batches).encode()).hexdigest()[:32]


def _is_state_processed(warehouse: Warehouse, state_hash: str) -> bool:
    return warehouse.exists(MONTHLY_TOTALS) and (
        warehouse.current_version(REVISIONS).source == state_hash
        or warehouse.has_batch(REVISIONS, state_hash)
    )


def _build_revision(raw_df: DataFrame, revision_number: int) -> DataFrame:
    conformed_df = raw_df.selectExpr(*conform_columns_sql("deal_uses", raw_df.schema))
    return monthly_totals(conformed_df).withColumn("revision", lit(revision_number))
