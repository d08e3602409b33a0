"""User-brand totals over a sliding date window, updated incrementally without rescanning the full window."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from dwellrank.functions.dates import logged_before
from dwellrank.operators.interactions import Lookups, aggregate_interactions
from dwellrank.operators.skew import lookup_join
from dwellrank.settings import DateWindow, format_day
from dwellrank.sources.files import Location
from dwellrank.sources.keyed_table import KeyedTable
from dwellrank.sources.probing import KeyProbe
from dwellrank.sources.scratch import scratch_scope
from dwellrank.sources.shop import Shop

_KEYS = ("userid", "brand_cd")
_COLUMNS = "userid string, brand_cd string, n_events long, stay double, old_events long, old_stay double"


def view_changes(
    views: DataFrame, old: DateWindow | None, new: DateWindow
) -> DataFrame:
    """Return the views that enter (``sign`` 1) or leave (-1) the window as it advances from ``old`` to ``new``.

    Each window includes only views logged by the end of its target day. New, late-arriving and expired views
    are scanned separately: a combined predicate would mix event date and arrival time, preventing the scan
    from skipping data logged earlier.
    """

    def logged_by_cutoff(window: DateWindow) -> Column:
        return logged_before(window.target + timedelta(1))

    new_window_views = views.filter(new.covers() & logged_by_cutoff(new)).withColumn(
        "sign", lit(1)
    )
    if old is None:
        return new_window_views
    new_day_views = new_window_views.filter(~old.covers())
    late_views = new_window_views.filter(old.covers() & ~logged_by_cutoff(old))
    expired_views = views.filter(
        old.covers() & ~new.covers() & logged_by_cutoff(old)
    ).withColumn("sign", lit(-1))
    return new_day_views.unionByName(late_views).unionByName(expired_views)


class SlidingTotals:
    """Persisted totals for the window ending on a target date, as of the end of that day.

    Advancing the window reads only the expiring days and the newly logged views. This assumes that membership
    and catalog data are unchanged; if either changes, rebuild in a new folder.
    """

    def __init__(self, shop: Shop, days: int, folder: Location) -> None:
        self.shop = shop
        self.lookups = Lookups(shop)
        self.days = days
        self._table = KeyedTable(folder, _COLUMNS, _KEYS)

    @scratch_scope()
    def move_to(self, target: date) -> DataFrame:
        """Advance the table to a target date and return the changed rows. A committed target is not reapplied.

        The result has ``change_kind`` (insert, update or delete) and the old and new events and stay per key.
        """
        version = int(format_day(target))
        latest_version = self._table.latest_version()
        if not self._table.has(version):
            if latest_version is not None and latest_version > version:
                raise ValueError(f"the totals are already past {target}")
            current_target = (
                None
                if latest_version is None
                else datetime.strptime(str(latest_version), "%Y%m%d").date()
            )
            self._table.commit(
                version,
                self._moved(current_target, target),
                delete_where="n_events = 0",
            )
        change_kind = "CASE WHEN old_events IS NULL THEN 'insert' WHEN n_events = 0 THEN 'delete' ELSE 'update' END"
        return self._table.written_in(version).selectExpr(
            *_KEYS,
            f"{change_kind} AS change_kind",
            "old_events",
            "old_stay",
            "nullif(n_events, 0) AS new_events",
            "if(n_events = 0, NULL, stay) AS new_stay",
        )

    def read(self) -> DataFrame:
        """``(userid, brand_cd, n_events, stay)`` at the latest target."""
        return self._table.read().select(*_KEYS, "n_events", "stay")

    def _moved(self, current_target: date | None, target: date) -> DataFrame:
        old_window = (
            None if current_target is None else DateWindow(current_target, self.days)
        )
        views = view_changes(
            self.shop.item_views, old_window, DateWindow(target, self.days)
        )
        deltas = (
            aggregate_interactions(views, self.lookups, ["sign"])
            .groupBy(*_KEYS)
            .agg(
                expr("sum(sign * n_events) AS more_events"),
                expr("sum(sign * stay) AS more_stay"),
            )
            .filter("more_events <> 0 OR more_stay <> 0")
        )
        probe = KeyProbe(deltas, _KEYS)
        existing_totals = self._table.rows_for(probe).selectExpr(
            *_KEYS, "n_events AS old_events", "stay AS old_stay"
        )
        return lookup_join(
            probe.rows, existing_totals, _KEYS, "left", match_nulls=True
        ).withColumns(
            {
                "n_events": expr("coalesce(old_events, 0) + more_events"),
                "stay": expr("coalesce(old_stay, 0) + more_stay"),
            }
        )
