"""Independent SQL statements of what the model and the dashboard return.

The statements run on DuckDB over the raw tables registered as views under their own
names. They re-derive everything from raw rows (profiling read-back, moves, stays,
touches, attribution, the lead mart) with SQL alone, then reuse the SQL formulation of
the dashboard sections. They are test material for comparing with the Spark jobs; the
library never executes them.
"""

from __future__ import annotations

from leadlens.operators.panel_sql import DUCKDB, sections

ZONE = "America/Santiago"
INSTANT = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?\s*(Z|z|[+-]\d{2}(:?\d{2})?)\s*$"


def inst(col: str) -> str:
    return f"(CASE WHEN regexp_matches({col}, '{INSTANT}') THEN try_cast(trim({col}) AS TIMESTAMPTZ) END)"


def _round_secs(a: str, b: str, unit: int) -> str:
    s = f"(epoch({b}) - epoch({a}))"
    half = unit // 2
    return (
        f"(CASE WHEN {s} >= 0 THEN floor(({s} * 100 + {half}) / {unit}) "
        f"ELSE -floor((-{s} * 100 + {half}) / {unit}) END / 100.0)"
    )


def days2(a: str, b: str) -> str:
    return _round_secs(a, b, 86400)


def hours2(a: str, b: str) -> str:
    return _round_secs(a, b, 3600)


def jobj(col: str) -> str:
    """The text as JSON when it is a valid object, else null."""
    return f"(CASE WHEN json_valid({col}) THEN CASE WHEN json_type({col}::JSON) = 'OBJECT' THEN {col}::JSON END END)"


# Kept payload keys (share of documents >= 1 %) and filler change-log fields.
PROFILE_CTES = f"""
payload_docs AS (SELECT {jobj('payload')} AS j FROM messages WHERE payload IS NOT NULL),
payload_keys AS (
  SELECT k, count(*) AS docs FROM (SELECT unnest(list_distinct(json_keys(j))) AS k FROM payload_docs WHERE j IS NOT NULL)
  GROUP BY k),
kept AS (SELECT k FROM payload_keys WHERE docs >= 0.01 * (SELECT count(*) FROM payload_docs)),
sc_stats AS (
  SELECT count(*) AS n_rows, count(DISTINCT field) AS d_field FROM stage_changes),
nv_top AS (
  SELECT max(k) * 1.0 / sum(k) AS share FROM (SELECT count(*) AS k FROM stage_changes WHERE new_value IS NOT NULL GROUP BY new_value)),
field_groups AS (
  SELECT field, count(DISTINCT new_value) AS d, count(*) AS n FROM stage_changes WHERE new_value IS NOT NULL GROUP BY field),
filler_ok AS (
  SELECT (SELECT d_field BETWEEN 2 AND 50 AND d_field * 1.0 / n_rows <= 0.05 FROM sc_stats)
     AND coalesce((SELECT share <= 0.99 FROM nv_top), false)
     AND count(*) >= 2 AND count(*) FILTER (WHERE d = 1) >= 3 AND count(*) FILTER (WHERE d > 2) >= 1
     AND sum(n) FILTER (WHERE d = 1) >= 0.2 * sum(n) AS ok
  FROM field_groups),
filler AS (SELECT coalesce(field, 'None') AS f FROM field_groups WHERE d = 1 AND (SELECT ok FROM filler_ok))"""


def _branch(key: str, path: str) -> str:
    return f"(CASE WHEN '{key}' IN (SELECT k FROM kept) THEN json_extract_string(j, '{path}') END)"


MODEL_CTES = (
    PROFILE_CTES
    + f""",
dim_stages AS (
  SELECT s.stage_id, f.name AS funnel, s.name, s.stage_order, s.is_terminal <> 0 AS is_terminal, s.funnel_id
  FROM funnel_stages s JOIN funnels f ON f.funnel_id = s.funnel_id),
moves0 AS (SELECT DISTINCT * FROM stage_changes WHERE field IS NOT NULL AND field NOT IN (SELECT f FROM filler)),
moves1 AS (
  SELECT m.entity_id AS contact_id, fs.name AS from_stage, ts.name AS to_stage, fs.stage_order AS from_order,
         ts.stage_order AS to_order, ts.is_terminal AS reaches_terminal, m.author_kind, {inst('m.created_at')} AS occurred_at,
         m.old_value, m.new_value, ts.stage_id AS to_id
  FROM moves0 m JOIN dim_stages ts ON ts.stage_id = try_cast(trim(m.new_value) AS BIGINT)
  LEFT JOIN dim_stages fs ON fs.stage_id = try_cast(trim(m.old_value) AS BIGINT)),
transitions AS (
  SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY occurred_at ASC NULLS LAST, from_order ASC NULLS LAST,
         to_order ASC NULLS LAST, author_kind ASC NULLS LAST, old_value ASC NULLS LAST, new_value ASC NULLS LAST) AS move_number,
         to_order - from_order AS jump
  FROM moves1),
leads0 AS (
  SELECT c.contact_id, c.funnel_id, f.name AS funnel, st.name AS current_stage, {inst('c.created_at')} AS created_at
  FROM contacts c JOIN funnels f ON f.funnel_id = c.funnel_id JOIN dim_stages st ON st.stage_id = c.current_stage_id),
byname AS (
  SELECT d.funnel_id, d.name AS stage, d.stage_order, min(d.is_terminal::INT) = 1 AS is_terminal
  FROM dim_stages d JOIN (SELECT funnel_id, name, min(stage_order) AS o FROM dim_stages GROUP BY funnel_id, name) m
    ON m.funnel_id = d.funnel_id AND m.name = d.name AND m.o = d.stage_order
  GROUP BY d.funnel_id, d.name, d.stage_order),
cutoff AS (SELECT max(occurred_at) AS c FROM transitions),
lm AS (SELECT * FROM transitions WHERE contact_id IN (SELECT contact_id FROM leads0)),
later AS (
  SELECT contact_id, move_number AS stay_number, to_stage AS stage, occurred_at AS entered_at,
         lead(occurred_at) OVER w AS left_at, lead(to_stage) OVER w AS left_to
  FROM lm WINDOW w AS (PARTITION BY contact_id ORDER BY move_number)),
initial AS (
  SELECT l.contact_id, 0 AS stay_number, coalesce(m.from_stage, l.current_stage) AS stage, l.created_at AS entered_at,
         m.occurred_at AS left_at, m.to_stage AS left_to
  FROM leads0 l LEFT JOIN lm m ON m.contact_id = l.contact_id AND m.move_number = 1),
stays AS (
  SELECT s.contact_id, s.stay_number, l.funnel, s.stage, b.stage_order, b.is_terminal, s.entered_at, s.left_at, s.left_to,
         s.left_at IS NULL AS is_current, {days2('s.entered_at', 'coalesce(s.left_at, (SELECT c FROM cutoff))')} AS days,
         l.funnel_id
  FROM (SELECT * FROM initial UNION ALL SELECT * FROM later) s JOIN leads0 l ON l.contact_id = s.contact_id
  LEFT JOIN byname b ON b.funnel_id = l.funnel_id AND b.stage = s.stage
  WHERE (SELECT c FROM cutoff) IS NOT NULL),
touch_rows AS (
  SELECT id, contact_id, sent_at, {jobj('payload')} AS j
  FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM messages WHERE payload IS NOT NULL) WHERE rn = 1),
cascade AS (
  SELECT id, contact_id, {inst('sent_at')} AS occurred_at,
         {_branch('referral', '$.referral.source_id')} AS b1, {_branch('form', '$.form.form_name')} AS b2,
         {_branch('entry_point', '$.entry_point')} AS b3, {_branch('web_context', '$.web_context.referrer')} AS b4
  FROM touch_rows),
cascade2 AS (
  SELECT id, contact_id, occurred_at,
         CASE WHEN b1 IS NOT NULL THEN 'ad' WHEN b2 IS NOT NULL THEN 'form' WHEN b3 IS NOT NULL THEN 'organico'
              WHEN b4 IS NOT NULL THEN 'web' END AS channel,
         coalesce(b1, b2, b3, b4) AS detail, b1 AS ad_id
  FROM cascade),
touchpoints AS (
  SELECT c.contact_id, c.id, c.occurred_at,
         row_number() OVER (PARTITION BY c.contact_id ORDER BY c.occurred_at ASC NULLS LAST, c.id) AS touch_number,
         count(*) OVER (PARTITION BY c.contact_id) AS n_t,
         coalesce(c.channel, 'outbound') AS channel, c.detail AS source_detail, a.campaign_name AS campaign, a.objective,
         c.channel AS cascade_channel, c.ad_id
  FROM cascade2 c LEFT JOIN ad_catalog a ON a.ad_id = c.ad_id),
crm AS (
  SELECT contact_id, min(s) AS crm_source FROM (
    SELECT contact_id, json_extract_string({jobj('payload')}, '$.source') AS s FROM crm_sync) WHERE s IS NOT NULL
  GROUP BY contact_id),
attribution AS (
  SELECT c.contact_id,
         coalesce(t.cascade_channel, 'crm:' || r.crm_source, 'sin_atribucion') AS raw_channel,
         t.detail_first AS detail, r.crm_source, t.ad_id, t.occurred_at AS first_contact_at
  FROM (SELECT DISTINCT contact_id FROM contacts) c
  LEFT JOIN (SELECT contact_id, cascade_channel, source_detail AS detail_first, ad_id, occurred_at FROM touchpoints
             WHERE touch_number = 1) t ON t.contact_id = c.contact_id
  LEFT JOIN crm r ON r.contact_id = c.contact_id),
attribution2 AS (
  SELECT contact_id, raw_channel, CASE WHEN raw_channel LIKE 'crm:%' THEN 'outbound' ELSE raw_channel END AS channel,
         raw_channel LIKE 'crm:%' AS channel_from_crm, coalesce(detail, crm_source) AS source_detail, ad_id, first_contact_at
  FROM attribution),
clean_msgs AS (
  SELECT id, contact_id, direction, sender_kind, sender_id, channel, template_id, {inst('sent_at')} AS sent_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM messages) WHERE rn = 1),
msg_stats AS (
  SELECT contact_id, count(*) AS n_messages, count(*) FILTER (WHERE sender_kind = 'asistente') AS n_msg_assistant,
         count(*) FILTER (WHERE sender_kind = 'vendedor') AS n_msg_seller
  FROM clean_msgs GROUP BY contact_id),
modal AS (
  SELECT contact_id, channel AS conversation_channel FROM (
    SELECT contact_id, channel, row_number() OVER (PARTITION BY contact_id ORDER BY count(*) DESC, channel) AS rn
    FROM clean_msgs WHERE channel IS NOT NULL GROUP BY contact_id, channel) WHERE rn = 1),
calls AS (
  SELECT call_id, contact_id, assistant_id, tool_name AS tool, success <> 0 AS success, arguments,
         {inst('executed_at')} AS executed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY call_id) AS rn FROM tool_calls) WHERE rn = 1),
escalation AS (
  SELECT contact_id, min(executed_at) AS escalated_at FROM calls WHERE tool = 'transferir_a_humano' GROUP BY contact_id),
handoff AS (
  SELECT e.contact_id, e.escalated_at, min(m.sent_at) AS answered_at
  FROM escalation e LEFT JOIN clean_msgs m ON m.contact_id = e.contact_id AND m.sender_kind = 'vendedor' AND m.sent_at > e.escalated_at
  GROUP BY e.contact_id, e.escalated_at),
won AS (
  SELECT s.contact_id, min(s.entered_at) AS won_at FROM stays s WHERE s.stage = 'Ganado' GROUP BY s.contact_id),
deepest AS (
  SELECT x.contact_id, x.max_order, (SELECT min(d.name) FROM dim_stages d WHERE d.funnel_id = x.funnel_id AND d.stage_order = x.max_order) AS deepest_stage
  FROM (SELECT contact_id, funnel_id, max(stage_order) AS max_order FROM stays WHERE is_terminal = false GROUP BY contact_id, funnel_id) x),
span AS (
  SELECT contact_id, count(*) AS n_moves, min(occurred_at) AS first_move_at, max(occurred_at) AS last_move_at,
         {days2('min(occurred_at)', 'max(occurred_at)')} AS days_in_funnel
  FROM transitions GROUP BY contact_id),
eav AS (
  SELECT contact_id,
         max(value) FILTER (WHERE key = 'tipo_vehiculo') AS tipo_vehiculo,
         max(value) FILTER (WHERE key = 'modelo_interes') AS modelo_interes,
         max(value) FILTER (WHERE key = 'forma_pago') AS forma_pago,
         max(value) FILTER (WHERE key = 'presupuesto') AS presupuesto,
         max(value) FILTER (WHERE key = 'parte_de_pago') AS parte_de_pago,
         max(value) FILTER (WHERE key = 'horario_contacto') AS horario_contacto
  FROM contact_attributes GROUP BY contact_id),
usage AS (
  SELECT contact_id,
         bool_or(tool = 'agendar_cita') AS uses_agendar_cita, bool_or(tool = 'buscar_stock') AS uses_buscar_stock,
         bool_or(tool = 'calificar_lead') AS uses_calificar_lead, bool_or(tool = 'cotizar_credito') AS uses_cotizar_credito,
         bool_or(tool = 'enviar_catalogo') AS uses_enviar_catalogo, bool_or(tool = 'transferir_a_humano') AS uses_transferir_a_humano
  FROM calls GROUP BY contact_id),
appointments AS (
  SELECT appointment_id, contact_id, seller_id, kind, status, branch, model_interest AS model,
         coalesce(status = 'no_show', false) AS is_no_show, {inst('scheduled_for')} AS scheduled_for, {inst('created_at')} AS created_at
  FROM appointments),
appt_flags AS (
  SELECT contact_id, bool_or(kind = 'test_drive') AS test_drive, bool_or(status = 'no_show') AS no_show FROM appointments GROUP BY contact_id),
leads AS (
  SELECT c.contact_id, c.city, c.seller_id, {inst('c.created_at')} AS created_at,
         strftime(timezone('{ZONE}', {inst('c.created_at')}), '%Y-%m') AS month,
         st.funnel, st.name AS current_stage, st.is_terminal, st.name = 'Ganado' AS is_won,
         st.is_terminal AND st.name <> 'Ganado' AS is_lost, d.deepest_stage, sp.days_in_funnel,
         {days2(inst('c.created_at'), 'w.won_at')} AS days_to_won,
         coalesce(a.channel_from_crm, false) AS channel_from_crm, a.channel, a.source_detail,
         ad.campaign_name AS campaign, ad.objective, ad.platform,
         coalesce((SELECT count(*) FROM touchpoints t WHERE t.contact_id = c.contact_id), 0) AS n_touches,
         e.tipo_vehiculo, e.modelo_interes, e.forma_pago, e.presupuesto, e.parte_de_pago, e.horario_contacto,
         coalesce(ms.n_messages, 0) AS n_messages, coalesce(ms.n_msg_assistant, 0) AS n_msg_assistant,
         coalesce(ms.n_msg_seller, 0) AS n_msg_seller, mo.conversation_channel,
         h.escalated_at IS NOT NULL AS transferred, h.answered_at IS NOT NULL AS answered_by_human,
         {hours2('h.escalated_at', 'h.answered_at')} AS hours_to_answer,
         coalesce(af.test_drive, false) AS test_drive, coalesce(af.no_show, false) AS no_show,
         c.contact_id IN (SELECT contact_id FROM campaign_contacts) AS campaign_received,
         coalesce(u.uses_agendar_cita, false) AS uses_agendar_cita, coalesce(u.uses_buscar_stock, false) AS uses_buscar_stock,
         coalesce(u.uses_calificar_lead, false) AS uses_calificar_lead, coalesce(u.uses_cotizar_credito, false) AS uses_cotizar_credito,
         coalesce(u.uses_enviar_catalogo, false) AS uses_enviar_catalogo,
         coalesce(u.uses_transferir_a_humano, false) AS uses_transferir_a_humano
  FROM contacts c JOIN dim_stages st ON st.stage_id = c.current_stage_id
  LEFT JOIN attribution2 a ON a.contact_id = c.contact_id
  LEFT JOIN ad_catalog ad ON ad.ad_id = a.ad_id
  LEFT JOIN deepest d ON d.contact_id = c.contact_id
  LEFT JOIN span sp ON sp.contact_id = c.contact_id
  LEFT JOIN won w ON w.contact_id = c.contact_id
  LEFT JOIN eav e ON e.contact_id = c.contact_id
  LEFT JOIN msg_stats ms ON ms.contact_id = c.contact_id
  LEFT JOIN modal mo ON mo.contact_id = c.contact_id
  LEFT JOIN handoff h ON h.contact_id = c.contact_id
  LEFT JOIN usage u ON u.contact_id = c.contact_id
  LEFT JOIN appt_flags af ON af.contact_id = c.contact_id),
team AS (SELECT * FROM team_members)"""
)


def _with(body: str) -> str:
    return f"WITH {MODEL_CTES.strip()}\n{body}"


FACT_SQL: dict[str, str] = {
    "fct_transitions": _with(
        "SELECT contact_id, from_stage, to_stage, from_order, to_order, reaches_terminal, author_kind, occurred_at, "
        "move_number, jump FROM transitions"
    ),
    "fct_stays": _with(
        "SELECT contact_id, stay_number, funnel, stage, stage_order, is_terminal, entered_at, left_at, left_to, is_current, days FROM stays"
    ),
    "fct_touchpoints": _with(
        "SELECT contact_id, id, occurred_at, touch_number, touch_number = 1 AS is_first, touch_number = n_t AS is_last, "
        "channel, source_detail, campaign, objective FROM touchpoints"
    ),
    "lead_attribution": _with(
        "SELECT contact_id, raw_channel, channel, channel_from_crm, source_detail, ad_id, first_contact_at FROM attribution2"
    ),
    "lead_message_stats": _with(
        "SELECT s.contact_id, n_messages, n_msg_assistant, n_msg_seller, conversation_channel FROM msg_stats s "
        "LEFT JOIN modal m ON m.contact_id = s.contact_id"
    ),
    "handoff_response": _with(
        f"SELECT contact_id, escalated_at, answered_at, {hours2('escalated_at', 'answered_at')} AS hours_to_answer FROM handoff"
    ),
    "days_to_won": _with(
        f"SELECT w.contact_id, w.won_at, {days2(inst('c.created_at'), 'w.won_at')} AS days_to_won FROM won w "
        "JOIN contacts c ON c.contact_id = w.contact_id"
    ),
    "deepest_stage": _with("SELECT contact_id, max_order, deepest_stage FROM deepest"),
    "event_span": _with("SELECT contact_id, n_moves, first_move_at, last_move_at, days_in_funnel FROM span"),
    "fct_leads": _with("SELECT * FROM leads"),
    "eav_pivot": _with("SELECT * FROM eav"),
    "lead_tool_usage": _with("SELECT * FROM usage"),
}


def _kpi_sql(name: str) -> str:
    text = sections(DUCKDB)[name]
    return f"WITH {MODEL_CTES.strip()},\npop AS (SELECT * FROM leads),\n_result AS ({text})\nSELECT * FROM _result"


KPI_NAMES = (
    "kpi_summary",
    "kpi_sales_by_month",
    "kpi_channels",
    "kpi_campaigns",
    "kpi_channel_month",
    "kpi_sources",
    "kpi_funnel",
    "kpi_stalled",
    "kpi_cohorts",
    "kpi_handoff",
    "kpi_tools",
    "kpi_sellers",
    "kpi_context",
    "kpi_demand",
    "kpi_no_show",
)

ORACLE_SQL: dict[str, str] = {**FACT_SQL, **{n: _kpi_sql(n) for n in KPI_NAMES}}
