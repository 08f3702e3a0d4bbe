"""The dashboard sections written a second time, as SQL over the facts.

This is an independent formulation of the KPI layer: the same contracts stated as SQL
text over three views (`pop` = filtered leads, `leads` = all leads, `stays`, `calls`,
`team`). It runs on Spark SQL to cross-check the DataFrame implementation under many
filter cases, and the same text runs on DuckDB, so a dialect object supplies the few
expressions that differ (local calendar fields, elapsed seconds, percentile rounding).
Hints are comments to DuckDB.
"""

from __future__ import annotations

from dataclasses import dataclass

ZONE = "America/Santiago"


@dataclass(frozen=True)
class Dialect:
    name: str

    def local_wall(self, ts: str) -> str:
        if self.name == "duckdb":
            return f"timezone('{ZONE}', {ts})"
        return f"convert_timezone('UTC', '{ZONE}', timestampadd(MICROSECOND, unix_micros({ts}), TIMESTAMP_NTZ'1970-01-01 00:00:00'))"

    def local_month(self, ts: str) -> str:
        if self.name == "duckdb":
            return f"strftime({self.local_wall(ts)}, '%Y-%m')"
        return f"date_format({self.local_wall(ts)}, 'yyyy-MM')"

    def local_date(self, ts: str) -> str:
        return f"CAST({self.local_wall(ts)} AS DATE)"

    def month_of_date(self, d: str) -> str:
        if self.name == "duckdb":
            return f"strftime({d}, '%Y-%m')"
        return f"date_format({d}, 'yyyy-MM')"

    def seconds(self, a: str, b: str) -> str:
        """Real seconds from a to b."""
        if self.name == "duckdb":
            return f"((epoch_us({b}) - epoch_us({a})) / 1000000.0)"
        return f"((unix_micros({b}) - unix_micros({a})) / 1000000.0)"


SPARK = Dialect("spark")
DUCKDB = Dialect("duckdb")


def rate(a: str, b: str) -> str:
    """round(100·a/b, 2) half away from zero for counts, null on an empty base."""
    return f"(CASE WHEN ({b}) = 0 THEN NULL ELSE floor((20000 * CAST({a} AS DOUBLE) + ({b})) / (2 * CAST({b} AS DOUBLE))) / 100 END)"


def round_dec(expr: str, digits: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(24,6)), {digits}) AS DOUBLE)"


def median(col: str, frac: float = 0.5) -> str:
    return f"percentile_cont({frac}) WITHIN GROUP (ORDER BY CAST({col} AS DECIMAL(18,2)))"


def sections(d: Dialect, window: int = 30, won_stage: str = "Ganado") -> dict[str, str]:
    cut = "(SELECT max(created_at) FROM leads)"
    in_window = f"(is_won AND days_to_won <= {window})"
    return {
        "kpi_summary": f"""
SELECT count(*) AS leads,
       count(*) FILTER (WHERE is_won) AS won,
       count(*) FILTER (WHERE is_terminal) AS closed,
       count(*) FILTER (WHERE NOT is_terminal) AS open,
       {rate("count(*) FILTER (WHERE is_won)", "count(*)")} AS conversion_rate,
       {rate("count(*) FILTER (WHERE test_drive)", "count(*)")} AS test_drive_rate,
       {rate("count(*) FILTER (WHERE transferred)", "count(*)")} AS transfer_rate,
       count(*) FILTER (WHERE transferred AND NOT answered_by_human) AS unanswered_handoffs,
       {rate("count(*) FILTER (WHERE transferred AND NOT answered_by_human)", "count(*)")} AS unanswered_handoff_rate,
       {round_dec(median("days_in_funnel"), 1)} AS median_days,
       {round_dec(median("days_in_funnel") + " FILTER (WHERE is_won)", 1)} AS days_to_sale,
       {rate("count(*) FILTER (WHERE no_show)", "count(*)")} AS no_show_rate
FROM pop""",
        "kpi_sales_by_month": f"""
SELECT {d.local_month("sold_at")} AS month, count(*) AS sales
FROM (SELECT p.contact_id, min(s.entered_at) AS sold_at
      FROM pop p JOIN stays s ON s.contact_id = p.contact_id AND s.stage = p.current_stage
      WHERE p.is_won GROUP BY p.contact_id) w
WHERE sold_at IS NOT NULL
GROUP BY 1""",
        "kpi_channels": f"""
SELECT channel, count(*) AS leads, count(*) FILTER (WHERE is_won) AS won,
       {rate("count(*) FILTER (WHERE is_won)", "count(*)")} AS conversion_rate,
       {rate("count(*) FILTER (WHERE test_drive)", "count(*)")} AS test_drive_rate,
       {round_dec("avg(CAST(days_in_funnel AS DECIMAL(18,2)))", 1)} AS avg_days,
       {round_dec("avg(CAST(n_messages AS DECIMAL(18,2)))", 1)} AS avg_messages
FROM pop GROUP BY channel""",
        "kpi_campaigns": f"""
SELECT platform, campaign, objective, count(*) AS leads, count(*) FILTER (WHERE is_won) AS won,
       {rate("count(*) FILTER (WHERE is_won)", "count(*)")} AS conversion_rate,
       {rate("count(*) FILTER (WHERE test_drive)", "count(*)")} AS test_drive_rate
FROM pop WHERE campaign IS NOT NULL GROUP BY platform, campaign, objective""",
        "kpi_channel_month": f"""
SELECT g.month, g.channel, g.leads, g.won, {rate("g.won", "g.leads")} AS conversion_rate, g.won_in_window,
       {rate("g.won_in_window", "g.leads")} AS window_rate,
       COALESCE({d.seconds("m.last_created", cut)} / 86400 >= {window}, false) AS measurable
FROM (SELECT month, channel, count(*) AS leads, count(*) FILTER (WHERE is_won) AS won,
             count(*) FILTER (WHERE {in_window}) AS won_in_window
      FROM pop GROUP BY month, channel) g
JOIN (SELECT month, max(created_at) AS last_created FROM pop GROUP BY month) m ON g.month = m.month""",
        "kpi_sources": f"""
SELECT channel, source_detail AS source, COALESCE(campaign, source_detail) AS label,
       count(*) AS leads, count(*) FILTER (WHERE is_won) AS won,
       {rate("count(*) FILTER (WHERE is_won)", "count(*)")} AS conversion_rate,
       {rate("count(*) FILTER (WHERE test_drive)", "count(*)")} AS test_drive_rate,
       {round_dec("avg(CAST(days_in_funnel AS DECIMAL(18,2)))", 1)} AS avg_days,
       {round_dec("avg(CAST(n_messages AS DECIMAL(18,2)))", 1)} AS avg_messages
FROM pop WHERE source_detail IS NOT NULL
GROUP BY channel, source_detail, COALESCE(campaign, source_detail)""",
        "kpi_funnel": f"""
SELECT stage, min(stage_order) AS stage_order, count(*) AS reached,
       count(*) FILTER (WHERE cur) AS stalled_here, {round_dec(median("d"), 1)} AS median_days
FROM (SELECT s.contact_id, s.stage, sum(s.days) AS d, max(CASE WHEN s.is_current THEN 1 ELSE 0 END) = 1 AS cur,
             min(s.stage_order) AS stage_order
      FROM stays s JOIN pop p ON p.contact_id = s.contact_id
      WHERE s.is_terminal = false GROUP BY s.contact_id, s.stage) x
GROUP BY stage""",
        "kpi_stalled": f"""
SELECT stage, min(stage_order) AS stage_order, count(*) AS open,
       count(*) FILTER (WHERE days <= 7) AS d0_7,
       count(*) FILTER (WHERE days > 7 AND days <= 30) AS d8_30,
       count(*) FILTER (WHERE days > 30 AND days <= 90) AS d31_90,
       count(*) FILTER (WHERE days > 90) AS d90_plus,
       {round_dec("max(days)", 0)} AS max_days,
       count(*) FILTER (WHERE days > 90) > count(*) / 2.0 AS mostly_stale
FROM stays s WHERE s.is_current AND s.is_terminal = false AND s.contact_id IN (SELECT contact_id FROM pop)
GROUP BY stage""",
        "kpi_cohorts": f"""
SELECT month, count(*) AS leads, count(*) FILTER (WHERE is_won) AS won,
       {rate("count(*) FILTER (WHERE is_won)", "count(*)")} AS conversion_rate,
       count(*) FILTER (WHERE {in_window}) AS won_in_window,
       {rate(f"count(*) FILTER (WHERE {in_window})", "count(*)")} AS window_rate,
       count(*) FILTER (WHERE NOT is_terminal) AS open,
       COALESCE({d.seconds("max(created_at)", cut)} / 86400 >= {window}, false) AS measurable
FROM pop GROUP BY month""",
        "kpi_handoff": f"""
SELECT bucket, bucket_order, count(*) AS leads, count(*) FILTER (WHERE is_won) AS won,
       {rate("count(*) FILTER (WHERE is_won)", "count(*)")} AS conversion_rate
FROM (SELECT is_won,
             CASE WHEN NOT transferred THEN 'no transferido' WHEN NOT answered_by_human THEN 'sin respuesta'
                  WHEN hours_to_answer < 1 THEN '< 1h' WHEN hours_to_answer < 4 THEN '1-4h'
                  WHEN hours_to_answer < 24 THEN '4-24h' ELSE '> 24h' END AS bucket,
             CASE WHEN NOT transferred THEN 5 WHEN NOT answered_by_human THEN 0 WHEN hours_to_answer < 1 THEN 1
                  WHEN hours_to_answer < 4 THEN 2 WHEN hours_to_answer < 24 THEN 3 ELSE 4 END AS bucket_order
      FROM pop) b
GROUP BY bucket, bucket_order""",
        "kpi_tools": f"""
SELECT c.tool, count(*) AS calls, count(DISTINCT c.contact_id) AS leads_touched,
       {rate("count(*) FILTER (WHERE NOT c.success)", "count(*)")} AS fail_rate,
       {rate("count(*) FILTER (WHERE p.is_won)", "count(*)")} AS conversion_by_calls,
       {rate("count(DISTINCT CASE WHEN p.is_won THEN c.contact_id END)", "count(DISTINCT c.contact_id)")} AS conversion_by_leads
FROM calls c JOIN pop p ON p.contact_id = c.contact_id
GROUP BY c.tool""",
        "kpi_sellers": f"""
WITH stale AS (
  SELECT contact_id, max(days) AS stale_days FROM stays
  WHERE is_current AND is_terminal = false AND stage_order IS NOT NULL GROUP BY contact_id),
per AS (
  SELECT /*+ MERGE(s) */ t.member_id AS seller_id, t.name, t.role, count(*) AS leads,
         count(*) FILTER (WHERE p.is_won) AS won,
         count(*) FILTER (WHERE p.channel = 'ad') AS paid_leads,
         count(*) FILTER (WHERE p.channel = 'ad' AND p.is_won) AS paid_won,
         count(*) FILTER (WHERE p.channel = 'organico') AS organic,
         count(*) FILTER (WHERE p.no_show) AS ns,
         count(*) FILTER (WHERE p.transferred) AS escalated,
         count(*) FILTER (WHERE p.transferred AND NOT p.answered_by_human) AS unanswered,
         count(*) FILTER (WHERE NOT p.is_terminal) AS open,
         count(*) FILTER (WHERE NOT p.is_terminal AND s.stale_days > 90) AS stalled
  FROM pop p JOIN team t ON t.member_id = p.seller_id LEFT JOIN stale s ON s.contact_id = p.contact_id
  GROUP BY t.member_id, t.name, t.role),
rated AS (
  SELECT seller_id, name, role, leads, won, {rate("won", "leads")} AS raw_rate, paid_leads,
         {rate("paid_won", "paid_leads")} AS paid_rate, {rate("organic", "leads")} AS organic_share,
         {rate("ns", "leads")} AS no_show_rate, escalated, unanswered, {rate("unanswered", "escalated")} AS unanswered_rate,
         open, stalled FROM per),
team_rate AS (SELECT {rate("sum(unanswered)", "sum(escalated)")} AS tr FROM per)
SELECT r.*, r.unanswered_rate > (SELECT tr FROM team_rate) AS above_team,
       row_number() OVER (ORDER BY r.paid_rate DESC NULLS LAST, r.name ASC NULLS LAST, r.seller_id) AS rank
FROM rated r""",
        "kpi_context": f"""
SELECT {d.local_date("max(created_at)")} AS cutoff, {d.local_date("min(created_at)")} AS start,
       (SELECT {round_dec(median("days_to_won", 0.75), 0)} FROM leads) AS p75_days_to_sale,
       {window} AS window_days
FROM leads""",
        "kpi_demand": f"""
SELECT tipo_vehiculo, modelo_interes, forma_pago, count(*) AS leads,
       {rate("count(*) FILTER (WHERE is_won)", "count(*)")} AS conversion_rate
FROM pop WHERE modelo_interes IS NOT NULL GROUP BY tipo_vehiculo, modelo_interes, forma_pago""",
        "kpi_no_show": f"""
SELECT a.branch, a.kind, count(*) AS appointments, {rate("count(*) FILTER (WHERE a.is_no_show)", "count(*)")} AS no_show_rate
FROM appointments a WHERE a.contact_id IN (SELECT contact_id FROM pop) GROUP BY a.branch, a.kind""",
    }


def _quote(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return str(int(v))


def filter_sql(f) -> str:
    """WHERE clause text of a `Filters` value (exact comparisons; nulls never pass)."""
    conds = ["TRUE"]
    for name in ("channel", "funnel", "city", "tipo_vehiculo", "seller_id"):
        values = list(getattr(f, name))
        if values:
            conds.append(f"COALESCE({name} IN ({', '.join(_quote(v) for v in values)}), false)")
    if f.month_from is not None:
        conds.append(f"COALESCE(month >= {_quote(f.month_from)}, false)")
    if f.month_to is not None:
        conds.append(f"COALESCE(month <= {_quote(f.month_to)}, false)")
    return " AND ".join(conds)
