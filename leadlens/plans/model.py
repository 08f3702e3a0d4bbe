"""The funnel model of one extract: profile read-back, staging, facts and the lead mart.

`FunnelModel` wires the operators together once. Every attribute is a lazy DataFrame
built on first use and reused by everything downstream, so one job that needs the mart,
the stays and the tool calls plans each of them a single time. Only small lists reach
the driver while planning: kept payload keys, filler fields, attribute keys and tool
names, each guarded against growing past a pivot limit.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.config import DEFAULT, Settings
from leadlens.operators import attribution as attr
from leadlens.operators import leads as lead_ops
from leadlens.operators import profiling, staging, timeline
from leadlens.sources.raw import RawTables, table_path
from leadlens.sources.storage import configured_checkpoint_dir, list_files, path_exists


class FunnelModel:
    """Dimensions and facts of one extract, derived lazily from its raw tables."""

    STORE_VERSION = "1"

    def __init__(
        self,
        raw: RawTables,
        cfg: Settings = DEFAULT,
        kept_keys: list[str] | None = None,
        filler_fields: list[str] | None = None,
        folder: str | None = None,
    ):
        self.raw = raw
        self.cfg = cfg
        self._kept_keys = kept_keys
        self._filler_fields = filler_fields
        self.folder = folder

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> FunnelModel:
        return cls(RawTables.read(spark, folder), cfg, folder=folder)

    @cached_property
    def store_root(self) -> str | None:
        """Folder of stored results for exactly these raw files and settings, if read from a folder.

        The key hashes every raw file's path, length and modification time with the settings,
        so a changed extract never reuses results of an earlier one.
        """
        if self.folder is None:
            return None
        spark = self.spark
        base = configured_checkpoint_dir(spark)
        if base is None:
            return None
        listing = [f for name in self.raw.names() for f in list_files(spark, table_path(self.folder, name))]
        key = hashlib.sha1(repr((self.STORE_VERSION, repr(self.cfg), listing)).encode()).hexdigest()
        return f"{base.rstrip('/')}/leadlens_core/{key}"

    @cached_property
    def facts_root(self) -> str | None:
        """Folder of the facts that others are built from: the extract's store, or else a new one."""
        if self.store_root is not None and self._kept_keys is None and self._filler_fields is None:
            return self.store_root
        base = configured_checkpoint_dir(self.spark)
        return base and f"{base.rstrip('/')}/leadlens_facts/{uuid.uuid4().hex}"

    def _stored(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A fact that is read several times: written once, then read from its files.

        Plans of what is built from it stay short, and its files are as many as its size calls for.
        Without a shared folder it is persisted instead.
        """
        if self.facts_root is None:
            return build().persist(StorageLevel.MEMORY_AND_DISK)
        path = f"{self.facts_root}/{name}"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            build().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @property
    def spark(self) -> SparkSession:
        return self.raw["contacts"].sparkSession

    # ---- profile read-back -------------------------------------------------------------

    @cached_property
    def profile_lookup(self) -> DataFrame:
        return profiling.profile_lookup(self.raw.tables, self.cfg)

    @cached_property
    def _lists(self) -> tuple[list[str], list[str]]:
        if self._kept_keys is not None and self._filler_fields is not None:
            return list(self._kept_keys), list(self._filler_fields)
        root = self.store_root
        if root is not None and path_exists(self.spark, f"{root}/profile_lookup/_SUCCESS"):
            kept, filler = profiling.lookup_lists(self.spark.read.parquet(f"{root}/profile_lookup"))
        else:
            lookup = self.profile_lookup
            if root is not None:
                lookup.write.mode("overwrite").parquet(f"{root}/profile_lookup")
                lookup = self.spark.read.parquet(f"{root}/profile_lookup")
            kept, filler = profiling.lookup_lists(lookup)
        return (
            list(self._kept_keys) if self._kept_keys is not None else kept,
            list(self._filler_fields) if self._filler_fields is not None else filler,
        )

    @property
    def kept_keys(self) -> list[str]:
        return self._lists[0]

    @property
    def filler_fields(self) -> list[str]:
        return self._lists[1]

    # ---- dimensions ----------------------------------------------------------------------

    @cached_property
    def dim_stages(self) -> DataFrame:
        return staging.dim_stages(self.raw["funnel_stages"], self.raw["funnels"])

    @cached_property
    def dim_team(self) -> DataFrame:
        return staging.dim_team(self.raw["team_members"])

    @cached_property
    def dim_ads(self) -> DataFrame:
        return staging.dim_ads(self.raw["ad_catalog"])

    @cached_property
    def funnels(self) -> DataFrame:
        return self.raw["funnels"]

    # ---- staging -----------------------------------------------------------------------

    @cached_property
    def clean_messages(self) -> DataFrame:
        # read by message counts, the modal channel and hand-off answers: computed once
        return self._stored("clean_messages", lambda: staging.clean_messages(self.raw["messages"]))

    @cached_property
    def fct_tool_calls(self) -> DataFrame:
        return self._stored("fct_tool_calls", lambda: staging.fct_tool_calls(self.raw["tool_calls"]))

    @cached_property
    def fct_appointments(self) -> DataFrame:
        return staging.fct_appointments(self.raw["appointments"], self.cfg)

    @cached_property
    def moves_source(self) -> DataFrame:
        return staging.drop_filler(self.raw["stage_changes"], self.filler_fields, self.cfg)

    @cached_property
    def attribute_keys(self) -> list[str]:
        return staging.attribute_keys(self.raw["contact_attributes"], self.cfg)

    @cached_property
    def eav(self) -> DataFrame:
        return staging.eav_pivot(self.raw["contact_attributes"], self.attribute_keys)

    # ---- timeline ----------------------------------------------------------------------

    @cached_property
    def transitions_all(self) -> DataFrame:
        return self._stored("transitions_all", lambda: timeline.transitions(self.moves_source, self.dim_stages))

    @cached_property
    def fct_transitions(self) -> DataFrame:
        return self.transitions_all.select(*timeline.TRANSITION_COLUMNS)

    @cached_property
    def stays_all(self) -> DataFrame:
        return self._stored(
            "stays_all", lambda: timeline.stays(self.raw["contacts"], self.dim_stages, self.funnels, self.transitions_all)
        )

    @cached_property
    def fct_stays(self) -> DataFrame:
        return self.stays_all.select(*timeline.STAY_COLUMNS)

    @cached_property
    def event_span(self) -> DataFrame:
        return timeline.event_span(self.transitions_all)

    @cached_property
    def days_to_won(self) -> DataFrame:
        return self._stored("days_to_won", lambda: timeline.days_to_won(self.stays_all, self.raw["contacts"], self.cfg))

    @cached_property
    def deepest_stage(self) -> DataFrame:
        return self._stored("deepest_stage", lambda: timeline.deepest_stage(self.stays_all, self.dim_stages))

    @cached_property
    def stage_days_map(self) -> DataFrame:
        return timeline.stage_days_map(self.stays_all)

    # ---- attribution -------------------------------------------------------------------

    @cached_property
    def cascade(self) -> DataFrame:
        return self._stored("cascade", lambda: attr.attribution_cascade(self.raw["messages"], self.kept_keys, self.cfg))

    @cached_property
    def fct_touchpoints(self) -> DataFrame:
        return attr.touchpoints(self.cascade, self.dim_ads, self.cfg)

    @cached_property
    def lead_attribution(self) -> DataFrame:
        return self._stored(
            "lead_attribution",
            lambda: attr.lead_attribution(self.raw["contacts"], self.cascade, self.raw["crm_sync"], self.cfg),
        )

    # ---- per-lead aggregates and the mart ------------------------------------------------
    # the larger ones are stored one by one: in a single plan they take Spark's driver too much memory

    @cached_property
    def lead_message_stats(self) -> DataFrame:
        return self._stored("lead_message_stats", lambda: lead_ops.lead_message_stats(self.clean_messages, self.cfg))

    @cached_property
    def handoff_response(self) -> DataFrame:
        return self._stored(
            "handoff_response", lambda: lead_ops.handoff_response(self.fct_tool_calls, self.clean_messages, self.cfg)
        )

    @cached_property
    def tools(self) -> list[str]:
        return lead_ops.tool_names(self.fct_tool_calls)

    @cached_property
    def lead_tool_usage(self) -> DataFrame:
        return lead_ops.lead_tool_usage(self.fct_tool_calls, self.tools)

    @cached_property
    def tool_call_maps(self) -> DataFrame:
        return lead_ops.tool_call_maps(self.fct_tool_calls)

    @cached_property
    def fct_leads(self) -> DataFrame:
        return lead_ops.fct_leads(
            contacts=self.raw["contacts"],
            stages=self.dim_stages,
            attribution=self.lead_attribution,
            ads=self.dim_ads,
            touches=self.cascade,
            attributes=self.eav,
            attribute_cols=self.attribute_keys,
            deepest=self.deepest_stage,
            span=self.event_span,
            won=self.days_to_won,
            msg_stats=self.lead_message_stats,
            handoff=self.handoff_response,
            usage=self.lead_tool_usage,
            tools=self.tools,
            appointments=self.fct_appointments,
            campaign_contacts=self.raw["campaign_contacts"],
            cfg=self.cfg,
        )

    def use_stored_core(self) -> FunnelModel:
        """Read the mart and its finer facts from the store of this extract, building them once.

        Jobs that read these facts many times (the panel, the filter matrix, per-seller funnels)
        call this first, so every section scans stored rows instead of replanning the model.
        """
        for name in ("fct_leads", "fct_appointments"):
            self.__dict__[name] = self._stored(name, lambda: getattr(self, name))
        self.__dict__.pop("cut", None)
        return self

    @cached_property
    def cut(self):
        """Latest lead creation instant of the whole dataset, as a scalar column."""
        return self.fct_leads.agg(F.max("created_at")).scalar()
