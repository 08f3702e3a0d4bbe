"""Jobs: one function per result, each taking (spark, folder of raw tables).

Each job reads the raw tables of one extract, builds what it needs through
`FunnelModel` and returns a lazy DataFrame; nothing is collected except small planning
lists. Optional keyword arguments (filters, seed, dataset ids, output folders) have
defaults so every job also runs with just (spark, folder).
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.config import DEFAULT, Settings
from leadlens.operators import attribution as attr
from leadlens.operators import campaigns, contracts, diff, exports, journeys, kpis, predictive, profiling, readings, relations, staging
from leadlens.operators.kpis import NO_FILTER, Filters
from leadlens.plans import pipeline
from leadlens.streaming import jobs as streaming
from leadlens.plans.model import FunnelModel
from leadlens.sources import catalog
from leadlens.sources.raw import RawTables
from leadlens.sources.storage import materialize


def _model(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> FunnelModel:
    return FunnelModel.from_folder(spark, folder, cfg)


def _core(spark: SparkSession, folder: str, cfg: Settings = DEFAULT) -> FunnelModel:
    """A model whose mart, stays, tool calls and appointments come from the fingerprinted store."""
    return _model(spark, folder, cfg).use_stored_core()


def _raw(spark: SparkSession, folder: str) -> RawTables:
    return RawTables.read(spark, folder)


# ---- dimensions and staging ---------------------------------------------------------------


def dim_stages(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return m.dim_stages.drop("funnel_id")


def dim_team(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).dim_team


def dim_ads(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).dim_ads


def clean_messages(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).clean_messages


def fct_appointments(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).fct_appointments


def fct_tool_calls(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).fct_tool_calls


def drop_filler(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).moves_source


def eav_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).eav


# ---- timeline -------------------------------------------------------------------------------


def fct_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).fct_transitions


def fct_stays(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).fct_stays


def event_span(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).event_span


def days_to_won(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).days_to_won


def deepest_stage(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).deepest_stage


def stage_days_map(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).stage_days_map


# ---- attribution ----------------------------------------------------------------------------


def json_key_whitelist(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return attr.json_key_whitelist(m.raw["messages"], m.kept_keys)


def attribution_cascade(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).cascade.select("id", "contact_id", "channel", "detail")


def fct_touchpoints(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).fct_touchpoints


def lead_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).lead_attribution


def last_touch(spark: SparkSession, folder: str) -> DataFrame:
    return attr.last_touch(_model(spark, folder).fct_touchpoints)


def touch_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return attr.touch_conflicts(m.raw["contacts"], m.fct_touchpoints)


# ---- per-lead aggregates and the mart -------------------------------------------------------


def lead_message_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).lead_message_stats


def handoff_response(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).handoff_response


def lead_tool_usage(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).lead_tool_usage


def tool_call_maps(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).tool_call_maps


def fct_leads(spark: SparkSession, folder: str) -> DataFrame:
    """The mart; fails when a contact has more than one row."""
    found = _core(spark, folder).fct_leads
    repeated = found.groupBy("contact_id").count().where("count > 1").limit(5).collect()
    if repeated:
        raise ValueError(f"contacts with more than one row in the mart: {[r.contact_id for r in repeated]}")
    return found


# ---- KPIs -----------------------------------------------------------------------------------


def _pop(m: FunnelModel, filters: Filters) -> DataFrame:
    return kpis.filter_population(m.fct_leads, filters)


def filter_population(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    return _pop(_core(spark, folder), filters).select("contact_id")


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    m = _core(spark, folder)
    return kpis.filter_options(m.fct_leads, m.dim_team)


def kpi_summary(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    return kpis.kpi_summary(_pop(_core(spark, folder), filters))


def kpi_sales_by_month(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    m = _core(spark, folder)
    return kpis.kpi_sales_by_month(_pop(m, filters), m.stays_all, m.cfg)


def kpi_channels(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    return kpis.kpi_channels(_pop(_core(spark, folder), filters))


def kpi_campaigns(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    return kpis.kpi_campaigns(_pop(_core(spark, folder), filters))


def kpi_channel_month(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    m = _core(spark, folder)
    return kpis.kpi_channel_month(_pop(m, filters), m.cut, m.cfg)


def kpi_sources(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    return kpis.kpi_sources(_pop(_core(spark, folder), filters))


def kpi_cohorts(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    m = _core(spark, folder)
    return kpis.kpi_cohorts(_pop(m, filters), m.cut, m.cfg)


def kpi_funnel(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    m = _core(spark, folder)
    return kpis.kpi_funnel(_pop(m, filters), m.stays_all)


def kpi_stalled(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    m = _core(spark, folder)
    return kpis.kpi_stalled(_pop(m, filters), m.stays_all, m.cfg)


def kpi_sellers(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    m = _core(spark, folder)
    return kpis.kpi_sellers(_pop(m, filters), m.stays_all, m.dim_team, m.cfg)


def kpi_context(spark: SparkSession, folder: str) -> DataFrame:
    m = _core(spark, folder)
    return kpis.kpi_context(m.fct_leads, m.cfg)


def kpi_handoff(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    return kpis.kpi_handoff(_pop(_core(spark, folder), filters))


def kpi_tools(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    m = _core(spark, folder)
    return kpis.kpi_tools(_pop(m, filters), m.fct_tool_calls)


def kpi_demand(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    return kpis.kpi_demand(_pop(_core(spark, folder), filters))


def kpi_no_show(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    m = _core(spark, folder)
    return kpis.kpi_no_show(_pop(m, filters), m.fct_appointments)


def kpi_panel(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    m = _core(spark, folder)
    return kpis.kpi_panel(kpis.panel_sections(m.fct_leads, m.stays_all, m.fct_tool_calls, m.dim_team, filters, m.cfg))


# ---- profiling ------------------------------------------------------------------------------


def unpivot_text(spark: SparkSession, folder: str, table: str = "stage_changes") -> DataFrame:
    return profiling.unpivot_text(_raw(spark, folder)[table])


def multi_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.multi_distinct(_raw(spark, folder).tables)


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_distinct_profile(_raw(spark, folder).tables)


def json_column_detect(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.json_column_detect(_raw(spark, folder).tables)


def profile_discriminators(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_discriminators(_raw(spark, folder).tables)


def profile_rule_a_global(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.rule_a_global(_raw(spark, folder).tables)


def profile_rule_a_filler(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.rule_a_filler(_raw(spark, folder).tables)


def profile_rule_b_eta2(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.rule_b_eta2(_raw(spark, folder).tables)


def profile_keys(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_keys(_raw(spark, folder).tables)


def profile_fk_inference(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_fk_inference(_raw(spark, folder).tables)


def profile_rule_c_json_keys(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.rule_c_json_keys(_raw(spark, folder).tables)


def profile_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_lookup(_raw(spark, folder).tables)


def bernoulli_sample(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return profiling.bernoulli_sample(_raw(spark, folder)["messages"], seed)


def attribute_keys(spark: SparkSession, folder: str) -> list[str]:
    return staging.attribute_keys(_raw(spark, folder)["contact_attributes"])


# ---- derived readings -----------------------------------------------------------------------


class _Sections:
    """KPI sections of one filtered population, built on demand over a materialized model."""

    def __init__(self, spark: SparkSession, folder: str, filters: Filters = NO_FILTER):
        self.m = _core(spark, folder)
        self.pop = kpis.filter_population(self.m.fct_leads, filters)

    def summary(self) -> DataFrame:
        return kpis.kpi_summary(self.pop)

    def funnel(self) -> DataFrame:
        return kpis.kpi_funnel(self.pop, self.m.stays_all)

    def stalled(self) -> DataFrame:
        return kpis.kpi_stalled(self.pop, self.m.stays_all, self.m.cfg)

    def channels(self) -> DataFrame:
        return kpis.kpi_channels(self.pop)

    def cohorts(self) -> DataFrame:
        return kpis.kpi_cohorts(self.pop, self.m.cut, self.m.cfg)

    def sales(self) -> DataFrame:
        return kpis.kpi_sales_by_month(self.pop, self.m.stays_all, self.m.cfg)

    def sellers(self) -> DataFrame:
        return kpis.kpi_sellers(self.pop, self.m.stays_all, self.m.dim_team, self.m.cfg)

    def handoff(self) -> DataFrame:
        return kpis.kpi_handoff(self.pop)

    def channel_month(self) -> DataFrame:
        return kpis.kpi_channel_month(self.pop, self.m.cut, self.m.cfg)

    def cutoff_month(self):
        ctx = kpis.kpi_context(self.m.fct_leads, self.m.cfg)
        return ctx.select(F.date_format("cutoff", "yyyy-MM")).scalar()


def funnel_dropoff(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    s = _Sections(spark, folder, filters)
    return readings.funnel_path(s.funnel(), s.summary().select("won"))


def worst_step(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    s = _Sections(spark, folder, filters)
    return readings.worst_step(readings.funnel_path(s.funnel(), s.summary().select("won")))


def slowest_stage(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    return readings.slowest_stage(_Sections(spark, folder, filters).funnel())


def period_over_period(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    s = _Sections(spark, folder, filters)
    return readings.period_over_period(s.cohorts(), s.sales(), s.cutoff_month())


def weighted_window_conversion(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    return readings.weighted_window_conversion(_Sections(spark, folder, filters).cohorts())


def channel_mix(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    s = _Sections(spark, folder, filters)
    return readings.channel_mix(s.channels(), s.summary())


def channel_gap(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    return readings.channel_gap(_Sections(spark, folder, filters).channels())


def seller_gap(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    return readings.seller_gap(_Sections(spark, folder, filters).sellers())


def risk_rules(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    s = _Sections(spark, folder, filters)
    return readings.risk_rules(s.summary(), s.stalled())


def finding_rules(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    s = _Sections(spark, folder, filters)
    return readings.finding_rules(s.channels(), s.summary(), s.handoff(), s.stalled())


def channel_month_matrix(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    return readings.channel_month_matrix(_Sections(spark, folder, filters).channel_month())


def live_portfolio(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    s = _Sections(spark, folder, filters)
    return readings.live_portfolio(s.summary(), s.stalled())


def sellers_with_total(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    s = _Sections(spark, folder, filters)
    return readings.sellers_with_total(kpis.seller_rows(s.pop, s.m.stays_all, s.m.dim_team, s.m.cfg))


def rank_channels(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    return readings.rank_channels(_Sections(spark, folder, filters).channels())


def monthly_evolution(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    s = _Sections(spark, folder, filters)
    return readings.monthly_evolution(s.sales(), s.cohorts(), s.cutoff_month())


def funnel_dropoff_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    """The funnel path of every seller's own leads, all sellers in one job."""
    s = _Sections(spark, folder)
    pop = s.pop.join(s.m.dim_team.select("member_id").withColumnRenamed("member_id", "seller_id"), "seller_id", "left_semi")
    funnel = kpis.kpi_funnel_by(pop, s.m.stays_all, ["seller_id"])
    won = kpis.won_by(pop, ["seller_id"])
    return readings.funnel_path(funnel, won, ["seller_id"])


# ---- contracts ------------------------------------------------------------------------------


def contract_unique(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.contract_unique(_raw(spark, folder).tables)


def contract_exact_count(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.contract_exact_count(_raw(spark, folder)["contact_attributes"])


def contract_constant(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.contract_constant(_raw(spark, folder)["crm_sync"])


def contract_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.contract_coverage(_core(spark, folder).fct_leads)


def coherence_audit(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return contracts.coherence_audit(m.raw["tool_calls"], m.raw["crm_sync"], m.fct_leads, m.cfg)


def anti_orphans(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    tables = dict(m.raw.tables)
    tables["lead_attribution"] = m.lead_attribution
    return contracts.anti_orphans(tables)


def quarantine_bad_rows(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Store the rows that the model can't use and their counts, and return the stored rows."""
    m, st, ds = _model(spark, folder), pipeline.DatasetStore(spark, store), _dataset_id(folder)
    st.write(contracts.quarantine_bad_rows(m.raw.tables, m.filler_fields, m.cfg), "quarantine", "rows", ds)
    stored = st.read("quarantine", "rows", ds)
    st.write(contracts.quarantine_counts(stored), "quarantine", "counts", ds)
    return stored


# ---- pipeline, storage and exports ----------------------------------------------------------


def _dataset_id(folder: str) -> str:
    """The folder's last name and a digest of its whole path, which folders of one name don't share."""
    path = folder.rstrip("/")
    return f"{path.rsplit('/', 1)[-1]}-{hashlib.sha256(path.encode()).hexdigest()[:12]}"


def load_dataset(spark: SparkSession, folder: str, dataset_id: str | None = None, store: str | None = None) -> DataFrame:
    return pipeline.load_dataset(spark, folder, dataset_id or _dataset_id(folder), pipeline.DatasetStore(spark, store))


def ingest_any_source(spark: SparkSession, folder: str, dataset_id: str | None = None, store: str | None = None) -> DataFrame:
    """Store and profile every table of a folder, described or not; one row per column.

    Without a store, the folder has one of its own, apart from the datasets that the model reads.
    """
    root = store or f"{pipeline.default_store(spark)}/sources/{_dataset_id(folder)}"
    found = pipeline.ingest_any_source(spark, folder, dataset_id or _dataset_id(folder), pipeline.DatasetStore(spark, root))
    return found.select("table_name", "position", "column_name", "kind", "rows")


def relation_map(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and references of every table in a folder, described or not."""
    return relations.relation_map(catalog.find_tables(spark, folder))


def declared_metric_signal(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.declared_metric_signal(_raw(spark, folder).tables)


def dataset_compare(
    spark: SparkSession, older: str, newer: str, store: str | None = None, filters: Filters = NO_FILTER
) -> DataFrame:
    """What changed in the dashboard between two stored datasets."""
    st = pipeline.DatasetStore(spark, store)
    panels = []
    for dataset_id in (older, newer):
        panels.append(_panel_by_section(pipeline.stored_sections(st, dataset_id, filters)))
    return diff.compare_panels(*panels)


def fidelity_check(spark: SparkSession, folder: str, dataset_id: str | None = None, store: str | None = None) -> DataFrame:
    ds = dataset_id or _dataset_id(folder)
    st = pipeline.DatasetStore(spark, store)
    if not st.has_dataset("raw", "contacts", ds):
        pipeline.load_dataset(spark, folder, ds, st)
    return pipeline.fidelity_check(spark, folder, st, ds)


def profile_report(spark: SparkSession, folder: str, dataset_id: str | None = None, store: str | None = None) -> DataFrame:
    ds = dataset_id or _dataset_id(folder)
    st = pipeline.DatasetStore(spark, store)
    pipeline.load_dataset(spark, folder, ds, st)
    return pipeline.profile_dataset(st, ds)


def model_dataset(spark: SparkSession, folder: str, dataset_id: str | None = None, store: str | None = None) -> DataFrame:
    ds = dataset_id or _dataset_id(folder)
    st = pipeline.DatasetStore(spark, store)
    pipeline.load_dataset(spark, folder, ds, st)
    pipeline.profile_dataset(st, ds)
    return pipeline.model_dataset(st, ds)


def dataset_panel(
    spark: SparkSession,
    folder: str,
    dataset_id: str | None = None,
    store: str | None = None,
    filters: Filters = NO_FILTER,
) -> DataFrame:
    """The whole panel from a stored dataset, the newest ready one by default.

    Without a store, the folder has one of its own, and its tables are stored and modelled there
    first if that hasn't been done. A given store without a ready dataset is an error.
    """
    ds, sections = _stored_sections(spark, folder, dataset_id, store, filters)
    panel = _panel_by_section(sections)
    return panel.select(F.lit(ds).alias("dataset_id"), *panel.columns)


def _panel_by_section(sections: dict[str, DataFrame]) -> DataFrame:
    """The panel, its sections computed one after the other.

    Storing and modelling a dataset leaves Spark's driver little room for a plan of all sections at once.
    """
    parts = [materialize(kpis.kpi_panel({name: sections[name]})) for name in kpis.SECTION_KEYS]
    return reduce(DataFrame.unionByName, parts)


def dataset_kpi(
    spark: SparkSession,
    folder: str,
    name: str = "kpi_summary",
    dataset_id: str | None = None,
    store: str | None = None,
    filters: Filters = NO_FILTER,
) -> DataFrame:
    """One KPI by name, such as `kpi_demand` or `filter_options`, from a stored dataset."""
    ds, sections = _stored_sections(spark, folder, dataset_id, store, filters)
    return sections[name].select(F.lit(ds).alias("dataset_id"), "*")


def _stored_sections(spark: SparkSession, folder: str, dataset_id: str | None, store: str | None, filters: Filters):
    root = store or f"{pipeline.default_store(spark)}/panels/{_dataset_id(folder)}"
    st = pipeline.DatasetStore(spark, root)
    logged = pipeline.path_exists(spark, f"{st.root}/load_log")
    if dataset_id is None and (not logged or store is None and not pipeline.ready_datasets(st).head(1)):
        model_dataset(spark, folder, store=root)
    ds = dataset_id or pipeline.newest_ready(st)
    return ds, pipeline.stored_sections(st, ds, filters)


def rerun_from_phase(
    spark: SparkSession, folder: str, phase: str | None = None, dataset_id: str | None = None, store: str | None = None
) -> DataFrame:
    """Run a phase and the later ones on what the earlier phases stored; fails if that is missing.

    Without a named phase it starts with the first one after the raw tables' loading, or with
    the loading itself for a dataset that isn't stored.
    """
    ds = dataset_id or _dataset_id(folder)
    st = pipeline.DatasetStore(spark, store)
    phase = phase or ("profile" if st.has_dataset("raw", "contacts", ds) else "ingest")
    return pipeline.rerun_from_phase(spark, folder, phase, ds, st)


def lead_snapshot(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Build the snapshot, store it and its dictionary-encoded twin, return the stored rows."""
    m = _core(spark, folder)
    snap = exports.lead_snapshot(
        m.fct_leads, m.stays_all, m.raw["contacts"], m.dim_stages, m.stage_days_map, m.tool_call_maps, m.cfg
    )
    st = pipeline.DatasetStore(spark, store)
    ds = _dataset_id(folder)
    st.write(snap, "export", "lead_snapshot", ds)
    stored = st.read("export", "lead_snapshot", ds)
    dictionary = exports.dictionary_encode(stored)
    st.write(dictionary, "export", "dictionary", ds)
    st.write(exports.encode_columns(stored, st.read("export", "dictionary", ds)), "export", "lead_snapshot_encoded", ds)
    return stored


def dictionary_encode(spark: SparkSession, folder: str) -> DataFrame:
    return exports.dictionary_encode(_core(spark, folder).fct_leads)


def latest_campaign_per_lead(spark: SparkSession, folder: str) -> DataFrame:
    return exports.latest_campaign_per_lead(_raw(spark, folder)["campaign_contacts"])


# ---- streaming ------------------------------------------------------------------------------


def _stream_store(spark: SparkSession, folder: str, name: str, store: str | None) -> str:
    root = (store or pipeline.default_store(spark)).rstrip("/")
    return f"{root}/stream/{_dataset_id(folder)}/{name}"


def stream_touchpoints(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    m = _model(spark, folder)
    path = _stream_store(spark, folder, "touchpoints", store)
    streaming.stream_touchpoints(spark, folder, path, m.kept_keys, m.dim_ads, m.cfg)
    return streaming.stored_touchpoints(spark, path)


def stream_current_stage(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    m = _model(spark, folder)
    path = _stream_store(spark, folder, "current_stage", store)
    streaming.stream_current_stage(spark, folder, path, m.filler_fields, m.dim_stages, m.cfg)
    return streaming.stored_current_stage(spark, path)


def stream_daily_messages(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    path = _stream_store(spark, folder, "daily_messages", store)
    streaming.stream_daily_messages(spark, folder, path)
    return streaming.stored_daily_messages(spark, path)


def stream_unanswered_handoffs(spark: SparkSession, folder: str, store: str | None = None, limit_hours: int = 24) -> DataFrame:
    path = _stream_store(spark, folder, "handoffs", store)
    streaming.stream_unanswered_handoffs(spark, folder, path)
    return streaming.unanswered_handoffs(spark, path, limit_hours)


# ---- journeys -------------------------------------------------------------------------------


def lead_timeline(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return journeys.lead_timeline(
        m.raw["contacts"], m.raw["campaign_contacts"], m.clean_messages, m.fct_tool_calls, m.fct_appointments, m.fct_transitions
    )


def _last_move(m: FunnelModel):
    return m.fct_transitions.agg(F.max("occurred_at")).scalar()


def conversion_by_lead_age(spark: SparkSession, folder: str, step_days: int = 30) -> DataFrame:
    m = _core(spark, folder)
    return journeys.conversion_by_lead_age(m.fct_leads, _last_move(m), step_days)


def stage_load_by_day(spark: SparkSession, folder: str) -> DataFrame:
    m = _core(spark, folder)
    return journeys.stage_load_by_day(m.stays_all, _last_move(m), m.cfg)


def reply_times(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return journeys.reply_times(m.clean_messages, m.cfg)


def phrase_conversion(spark: SparkSession, folder: str) -> DataFrame:
    m = _core(spark, folder)
    return journeys.phrase_conversion(m.raw["messages"], m.fct_leads)


def channel_credit(spark: SparkSession, folder: str) -> DataFrame:
    m = _core(spark, folder)
    return journeys.channel_credit(m.fct_leads, m.fct_touchpoints)


# ---- campaigns ------------------------------------------------------------------------------


def campaign_lift(spark: SparkSession, folder: str) -> DataFrame:
    m = _core(spark, folder)
    return campaigns.campaign_lift(m.fct_leads, m.stays_all, m.raw["campaign_contacts"], _last_move(m), m.cfg)


def cost_per_sale(spark: SparkSession, folder: str, spend: DataFrame) -> DataFrame:
    """Cost per lead and sale of each advertising campaign; `spend` has day, ad_id and amount."""
    m = _core(spark, folder)
    return campaigns.cost_per_sale(spend, m.fct_leads, m.dim_ads, kpis.kpi_cohorts(m.fct_leads, m.cut, m.cfg), m.cfg)


# ---- forward-looking readings ---------------------------------------------------------------


def stage_absorption_probability(spark: SparkSession, folder: str) -> DataFrame:
    m = _core(spark, folder)
    return predictive.stage_absorption_probability(m.stays_all, m.dim_stages, m.cfg)


def stage_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return readings.stage_transition_matrix(_core(spark, folder).stays_all)


def sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    m = _core(spark, folder)
    chances = predictive.stage_absorption_probability(m.stays_all, m.dim_stages, m.cfg)
    return readings.sales_forecast(m.stays_all, chances, m.cfg)


def approx_stay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return predictive.approx_stay_percentiles(_core(spark, folder).stays_all)


def win_propensity(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    m = _core(spark, folder)
    return predictive.win_propensity(m.fct_leads, seed)


# ---- cross-checks ---------------------------------------------------------------------------


def filter_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Disagreements between the DataFrame and SQL formulations of the panel; fails if there are any."""
    m = _core(spark, folder)
    seller = m.fct_leads.where("seller_id IS NOT NULL").agg({"seller_id": "min"}).first()[0]
    appts = materialize(m.fct_appointments)
    cases = diff.filter_cases(seller)
    return diff.require_agreement(
        diff.filter_matrix(spark, m.fct_leads, m.stays_all, m.fct_tool_calls, m.dim_team, appts, cases)
    )


def kpi_panel_sql(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    """The panel computed by the SQL formulation of the sections, in the panel's long form."""
    m = _core(spark, folder)
    return diff.sql_panel(spark, m.fct_leads, m.stays_all, m.fct_tool_calls, m.dim_team, m.fct_appointments, filters)


def result_diff(spark: SparkSession, folder: str, filters: Filters = NO_FILTER) -> DataFrame:
    """Full outer diff of the DataFrame panel against the SQL panel for one filter."""
    m = _core(spark, folder)
    left = kpis.kpi_panel(kpis.panel_sections(m.fct_leads, m.stays_all, m.fct_tool_calls, m.dim_team, filters, m.cfg))
    right = diff.sql_panel(spark, m.fct_leads, m.stays_all, m.fct_tool_calls, m.dim_team, m.fct_appointments, filters)
    return diff.result_diff(left, right)


def scan_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw table of the folder with its row count and column list, read in one job."""
    raw = _raw(spark, folder)
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("long"), F.lit(",".join(df.columns)).alias("columns")
        )
        for name, df in raw.tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
