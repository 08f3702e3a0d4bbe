"""A tiny hand-made extract with the edge cases the model must get right.

Every row here is made up for the tests: names, ids, payloads and instants are invented.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from leadlens.sources.raw import RAW_SCHEMAS

UTC = dt.timezone.utc

FUNNELS = [(1, "F1"), (2, "F2")]
STAGES = [
    (11, 1, "Nuevo", 1, 0),
    (12, 1, "Contactado", 2, 0),
    (13, 1, "Ganado", 3, 1),
    (14, 1, "Perdido", 4, 1),
    (21, 2, "Nuevo", 1, 0),
    (22, 2, "Propuesta", 2, 0),
    (23, 2, "Otra", 2, 0),
    (24, 2, "Ganado", 3, 1),
    (25, 2, "Perdido", 4, 1),
]
TEAM = [(100, "Ana ", "vendedor", 1, "2020-01-01"), (101, "Beto", "vendedor", 0, None), (102, "Bot", "asistente", 1, "bad")]
ADS = [("0123", "facebook", "Camp A", "Camp A | set", "mensajes"), ("555", "instagram", "camp a ", "x", "trafico")]
CONTACTS = [
    # won after two moves stamped at the same instant
    (1, 1, 13, "Valdoria", 100, "2025-03-01 10:00:00-03:00"),
    # never moved
    (2, 1, 11, "valdoria ", 101, "2025-03-02 10:00:00-03:00"),
    # created after the last move of the extract: its open stay is negative
    (3, 1, 12, None, None, "2025-12-01 10:00:00-03:00"),
    # first move has no known origin stage
    (4, 1, 12, "Valdoria", 100, "2025-03-03 10:00:00-03:00"),
    # entered the won stage and later left it
    (5, 1, 12, "Valdoria", 100, "2025-03-04 10:00:00-03:00"),
    # won 30 calendar days after creation, across the end of daylight saving
    (6, 2, 24, "Puerto", 101, "2025-03-20 12:00:00-03:00"),
    # sale at 21:30 local on the last day of September
    (7, 2, 24, "Puerto", 100, "2025-09-01 10:00:00-03:00"),
    # tied message channels and a tool called twice
    (8, 2, 22, "Puerto", 100, "2025-09-02T13:00:00Z"),
    # several web touches, so that most payloads are valid JSON
    (9, 2, 21, "Puerto", None, "2025-09-03 10:00:00-03:00"),
]
CHANGES = [
    (1, "etapa", "11", "12", "vendedor", "2025-03-05 12:00:00-03:00"),
    (1, "etapa", "12", "13", "vendedor", "2025-03-05 12:00:00-03:00"),
    (1, "etapa", "12", "13", "vendedor", "2025-03-05 12:00:00-03:00"),
    (1, "nota", "(oculto)", "(oculto)", "sistema", "2025-03-05 13:00:00-03:00"),
    (4, "etapa", None, "12", "asistente", "2025-04-01 09:00:00-03:00"),
    (5, "etapa", "11", "13", "vendedor", "2025-04-10 09:00:00-03:00"),
    (5, "etapa", "13", "12", "vendedor", "2025-04-20 09:00:00-04:00"),
    (5, "etapa", "12", "9999", "vendedor", "2025-04-21 09:00:00-04:00"),
    (6, "etapa", "21", "24", "vendedor", "2025-04-19 12:00:00-04:00"),
    (7, "etapa", "21", "24", "vendedor", "2025-09-30 21:30:00-03:00"),
    (8, "etapa", "21", "22", "asistente", "2025-10-15 10:00:00-03:00"),
]
MESSAGES = [
    (1001, 1, "entrante", "cliente", None, "whatsapp", None, "2025-03-01 10:05:00-03:00",
     '{"referral": {"source_id": "0123"}, "entry_point": "wa", "x_meta_001": "1"}', "hola", 0),
    (1001, 1, "entrante", "cliente", None, "whatsapp", None, "2025-03-01 10:05:00-03:00",
     '{"referral": {"source_id": "0123"}, "entry_point": "wa", "x_meta_001": "1"}', "hola", 0),
    (1002, 1, "saliente", "vendedor", 100, "whatsapp", None, "2025-03-01 11:00:00-03:00", None, "ok", 0),
    (1003, 2, "entrante", "cliente", None, "instagram", None, "2025-03-02 10:05:00-03:00", '{"trunc', "x", 0),
    (1004, 4, "entrante", "cliente", None, "web", None, "2025-03-03 10:05:00-03:00",
     '{"referral": null, "form": {"form_name": "agenda"}}', "x", 0),
    (1005, 5, "entrante", "cliente", None, "whatsapp", None, "2025-03-04 10:05:00-03:00", '{"referral": null, "entry_point": ""}', "x", 0),
    (1006, 5, "entrante", "cliente", None, "whatsapp", None, "2025-03-04 10:01:00-03:00", "[]", "x", 0),
    (1007, 8, "entrante", "cliente", None, "whatsapp", None, "2025-09-02T13:05:00Z", None, "a", 0),
    (1008, 8, "entrante", "cliente", None, "whatsapp", None, "2025-09-02T13:06:00Z", None, "b", 0),
    (1009, 8, "saliente", "asistente", 102, "instagram", None, "2025-09-02T13:07:00Z", None, "c", 1),
    (1010, 8, "saliente", "vendedor", 100, "instagram", None, "2025-09-02T14:00:00Z", None, "d", 0),
    (1011, 8, "saliente", "vendedor", 100, "instagram", None, "2025-09-02T13:10:00Z", None, "e", 0),
] + [
    (1100 + i, 9, "entrante", "cliente", None, "web", None, f"2025-09-03 10:0{i}:00-03:00",
     '{"referral": null, "web_context": {"referrer": "https://example.test/' + str(i) + '"}}', "w", 0)
    for i in range(6)
]
CALLS = [
    (1, 8, 102, "transferir_a_humano", 1, "{}", None, 5, "2025-09-02T13:30:00Z"),
    (2, 8, 102, "transferir_a_humano", 0, "{}", None, 5, "2025-09-02T13:40:00Z"),
    (3, 5, 102, "calificar_lead", 1, "{}", '{"score": 7, "calificado": true}', 5, "2025-03-04 11:00:00-03:00"),
    (3, 5, 102, "calificar_lead", 1, "{}", '{"score": 7, "calificado": true}', 5, "2025-03-04 11:00:00-03:00"),
]
APPOINTMENTS = [
    (1, 1, 100, "test_drive", "completada", "Centro", "Pico", "2025-03-02 10:00:00-03:00", "2025-03-01 12:00:00-03:00"),
    (2, 8, 100, "visita_showroom", "no_show", "Norte", "Pico", "2025-09-05 10:00:00-03:00", "2025-09-02 12:00:00-03:00"),
    (3, 8, 100, "tasacion", "agendada", "Norte", None, "2026-09-05 10:00:00-03:00", "2025-09-03 12:00:00-03:00"),
]
ATTRIBUTES = [
    (1, "tipo_vehiculo", "suv"),
    (1, "modelo_interes", "Pico"),
    (1, "modelo_interes", "Atlas"),
    (8, "forma_pago", "credito"),
    (8, "forma_pago", "credito"),
]
CRM = [
    (2, '{"source": "meta_ads", "lifecyclestage": "lead"}', "ok"),
    (2, '{"lifecyclestage": "lead"}', "ok"),
    (3, '{"source": "b_base", "lifecyclestage": "lead"}', "ok"),
    (3, '{"source": "a_base", "lifecyclestage": "lead"}', "error"),
]
CAMPAIGNS = [(1, "CMP-1", dt.datetime(2025, 3, 5, 12, tzinfo=UTC)), (1, "CMP-0", dt.datetime(2025, 3, 5, 12, tzinfo=UTC))]

TABLES = {
    "funnels": FUNNELS,
    "funnel_stages": STAGES,
    "team_members": TEAM,
    "ad_catalog": ADS,
    "contacts": CONTACTS,
    "stage_changes": CHANGES,
    "messages": MESSAGES,
    "tool_calls": CALLS,
    "appointments": APPOINTMENTS,
    "contact_attributes": ATTRIBUTES,
    "crm_sync": CRM,
    "campaign_contacts": CAMPAIGNS,
}


def _arrow_type(dtype) -> pa.DataType:
    name = dtype.typeName()
    return {"long": pa.int64(), "string": pa.string(), "timestamp": pa.timestamp("us", tz="UTC")}[name]


def write(folder: str) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, rows in TABLES.items():
        schema = RAW_SCHEMAS[name]
        cols = {f.name: [r[i] for r in rows] for i, f in enumerate(schema.fields)}
        arrow = pa.schema([(f.name, _arrow_type(f.dataType)) for f in schema.fields])
        pq.write_table(pa.table(cols, schema=arrow), os.path.join(folder, f"{name}.parquet"))
    return folder
