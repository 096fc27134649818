"""The views of one run that several plans share."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rostersync.config import CONF_LINKS, SyncConfig, config_from_spark
from rostersync.operators import directory
from rostersync.plans import groups as gp
from rostersync.plans import users as up
from rostersync.session import cut_lineage
from rostersync.sources.links import TABLES, LinkStore
from rostersync.sources.tables import Inputs

Keep = Callable[[str, DataFrame], DataFrame]


def checkpoint_keep(name: str, df: DataFrame) -> DataFrame:
    """Materialise a shared view in the session's checkpoint folder."""
    return cut_lineage(df)


class RunContext:
    """Inputs, settings and the opening directory views of one synchronisation run.

    Views read by several plans (the per-entry table, the user and group
    snapshots, the planned and admitted users, staff edges, changes)
    are materialised once through ``keep`` and read back, instead of being
    recomputed by every plan that uses them. By default ``keep`` checkpoints
    into the session's shared folder; a whole run passes a ``keep`` that writes
    into its run folder, so a resumed run reads the very same opening state.
    ``snapshots`` holds opening views that the run before has already written.
    ``attrs`` are the attributes in the per-entry table and the snapshots.
    """

    def __init__(self, inputs: Inputs, cfg: SyncConfig, keep: Keep | None = None, snapshots: dict[str, DataFrame] | None = None,
                 attrs: tuple[str, ...] = directory.ENTRY_ATTRS):
        self.inputs = inputs
        self.cfg = cfg
        self.keep = keep or checkpoint_keep
        self.snapshots = snapshots or {}
        self.attrs = attrs

    def _opening(self, name: str, view: Callable[[], DataFrame]) -> DataFrame:
        return self.snapshots[name] if name in self.snapshots else self.keep(name, view())

    @classmethod
    def open(cls, spark: SparkSession, source: str, cfg: SyncConfig | None = None,
             attrs: tuple[str, ...] = directory.ENTRY_ATTRS) -> "RunContext":
        inputs = Inputs(spark, source)
        folder = spark.conf.get(CONF_LINKS, None)
        store = LinkStore(spark, folder) if folder else None
        if store and store.parts():
            inputs = inputs.replace(**{table: store.table(kind) for kind, (table, _) in TABLES.items()})
        return cls(inputs, cfg or config_from_spark(spark), attrs=attrs)

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    @cached_property
    def entries(self) -> DataFrame:
        return self._opening("entries", lambda: directory.entry_table(self.inputs.dir_entries, self.attrs))

    @cached_property
    def dns(self) -> DataFrame:
        """Every DN once. New entries are checked against it several times, and lower-casing the DN of each value would take long."""
        return self.keep("dns", directory.distinct_dns(self.inputs.dir_entries))

    @cached_property
    def users(self) -> DataFrame:
        return self._opening("ad_users", lambda: directory.snapshot_users(self.entries, self.cfg))

    @cached_property
    def groups(self) -> DataFrame:
        return self._opening("ad_groups", lambda: directory.snapshot_groups(self.entries, self.cfg))

    # users
    @cached_property
    def named(self) -> DataFrame:
        return up.eligible_named(self.inputs, self.cfg)

    @cached_property
    def plan(self) -> DataFrame:
        return self.keep("plan", up.plan_users(self.inputs, self.cfg, self.users, self.entries))

    @cached_property
    def admitted(self) -> DataFrame:
        return self.keep("admitted", up.admit_new_users(self.plan, self.inputs.dir_entries, self.cfg,
                                                        keep=self.keep, dns=self.dns))

    # groups
    @cached_property
    def linked(self) -> DataFrame:
        return gp.linked_groups(self.inputs, self.cfg, self.groups)

    @cached_property
    def relabels(self) -> DataFrame:
        return gp.plan_group_relabels(self.linked)

    @cached_property
    def relabel_changes(self) -> DataFrame:
        return gp.relabel_changes(self.inputs.dir_entries, self.relabels)

    @cached_property
    def planned_groups(self) -> dict[str, DataFrame]:
        return {spec.kind: gp.plan_unit_groups(self.inputs, spec, self.dns) for spec in gp.unit_specs(self.cfg)}

    def membership(self, kind: str) -> DataFrame:
        spec = {s.kind: s for s in gp.unit_specs(self.cfg)}[kind]
        return gp.unit_membership(self.inputs, self.cfg, spec, self.groups, self.users, keep=self.keep)

    @cached_property
    def desired(self) -> DataFrame:
        # Cheap to rebuild: the staff edges beneath it are already kept.
        return self.membership("dept").unionByName(self.membership("post"))

    @cached_property
    def membership_changes(self) -> DataFrame:
        return gp.membership_changes(self.inputs.dir_entries, self.desired)

    @cached_property
    def changes(self) -> DataFrame:
        return self.keep("changes", self.relabel_changes.unionByName(self.membership_changes).distinct())
