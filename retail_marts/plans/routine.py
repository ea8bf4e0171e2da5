"""Apply pending updates to a warehouse in stages, refreshing the marts after each stage."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from retail_marts.plans.intake import apply_exports
from retail_marts.plans.marts import Mart, mart_health_check, refresh_marts
from retail_marts.sources.csv_export import APPEND, MERGE, REPLACE, CsvExport
from retail_marts.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Updates:
    """Exports to apply, oldest first: member or appointment merges, late deal uses to append, and full exports."""

    merges: Sequence[CsvExport] = ()
    late_deals: Sequence[CsvExport] = ()
    backlog: Sequence[CsvExport] = ()


def update_and_refresh(
    warehouse: Warehouse,
    pending: Updates,
    as_of: date,
    extra_marts: Sequence[Mart] = (),
    after_stage: Callable[[str], None] = lambda stage: None,
) -> dict[str, DataFrame]:
    """Apply the merges, the late deals and the backlog, and return each stage's `mart_health_check`.

    After each stage, the marts are refreshed (raising `MartError` on the first failure) and then
    `after_stage` is called. An unreadable export is rejected and changes nothing. Each export is recorded
    in its table's ledger, so a restart or a later run with more exports refreshes stale marts without
    reapplying it, even if its table has since been replaced. The backlog is applied last and is superseded
    only by newer full exports; `intake.process_inbox` orders exports by received date instead.
    """
    stages = {
        "merges": (MERGE, pending.merges),
        "late_deals": (APPEND, pending.late_deals),
    }
    stages["backlog"] = REPLACE, pending.backlog
    health_checks = {}
    for stage, (load_mode, exports) in stages.items():
        apply_exports(
            warehouse,
            [replace(export, load_mode=load_mode) for export in exports],
            outdated_by=[REPLACE],
        )
        refresh_marts(warehouse, as_of, extra_marts, only_stale=True)
        health_checks[stage] = mart_health_check(warehouse)
        after_stage(stage)
    return health_checks
