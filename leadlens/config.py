"""Declared settings: profiling thresholds, business vocabulary and the attribution cascade.

Everything the model must agree on is a literal here, passed to the operators, so that a
different dealer (other zone, other success stage) only changes this object.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class CascadeBranch:
    """One branch of the attribution cascade: a JSON path and the channel it implies."""

    top_key: str
    path: str
    channel: str


# Attribution cascade, first branch with content wins: ad referral, lead form,
# organic entry point, web referrer.
DEFAULT_CASCADE = (
    CascadeBranch("referral", "$.referral.source_id", "ad"),
    CascadeBranch("form", "$.form.form_name", "form"),
    CascadeBranch("entry_point", "$.entry_point", "organico"),
    CascadeBranch("web_context", "$.web_context.referrer", "web"),
)


@dataclass(frozen=True)
class Settings:
    # dealer's local zone: decides months and local dates
    zone: str = "America/Santiago"
    # observation window for cohort conversion, in days
    window_days: int = 30
    # stage that means a sale
    won_stage: str = "Ganado"
    # assistant tool that hands a lead to a human seller
    handoff_tool: str = "transferir_a_humano"
    # sender kinds in the message log
    seller_kind: str = "vendedor"
    assistant_kind: str = "asistente"
    client_kind: str = "cliente"
    # channel names used by the mart and the KPIs
    paid_channel: str = "ad"
    organic_channel: str = "organico"
    fallback_channel: str = "outbound"
    unattributed: str = "sin_atribucion"
    crm_prefix: str = "crm:"
    # appointment vocabulary
    test_drive_kind: str = "test_drive"
    no_show_status: str = "no_show"
    # days after which an open stay counts as stalled
    stale_days: int = 90
    cascade: tuple[CascadeBranch, ...] = DEFAULT_CASCADE
    # profiling thresholds
    dominant_share: float = 0.99
    discriminator_min: int = 2
    discriminator_max: int = 50
    discriminator_ratio: float = 0.05
    filler_min_degenerate: int = 3
    filler_min_share: float = 0.20
    eta2_low: float = 0.01
    eta2_high: float = 0.99
    key_ratio: float = 0.95
    fk_overlap: float = 0.50
    json_key_share: float = 0.01
    json_parse_share: float = 0.9
    # metrics to be judged by their natural grouper: table, metric, grouper
    declared_metrics: tuple[tuple[str, str, str], ...] = (
        ("tool_calls", "duration_ms", "tool_name"),
        ("tool_calls", "success", "tool_name"),
    )
    # sampling used by the Bernoulli sampler
    sample_above_rows: int = 200_000
    sample_target_rows: int = 120_000
    # the change-log column holding stage ids and the field that partitions it
    change_value_column: str = "new_value"
    change_field_column: str = "field"
    payload_target: str = "messages.payload"
    # attribute keys in their declared order; keys found beyond these follow, sorted
    attribute_order: tuple[str, ...] = field(
        default=(
            "tipo_vehiculo",
            "modelo_interes",
            "forma_pago",
            "presupuesto",
            "parte_de_pago",
            "horario_contacto",
        )
    )


DEFAULT = Settings()
