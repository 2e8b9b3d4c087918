"""Event feature definitions: settings, column names and SQL formulas.

Each feature is a formula over a lead's *totals*: count, sum, min and max aggregates of its event
history, stored in underscore-prefixed columns. Batch jobs, online scoring and streaming compute the
totals differently, but all apply these formulas to avoid training-serving skew.
Totals are null for leads with no history.
"""

import re
import zlib
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from callfirst.functions.clock import MICROS_PER_HOUR
from callfirst.functions.text import quoted
from callfirst.schema import MISSING_LEVEL

# Event types and navigation contexts that get dedicated feature columns by default.
EVENT_TYPES = (
    "item_view",
    "search",
    "favorite",
    "chat_open",
    "call_click",
    "detail_expand",
    "photo_swipe",
)
CONTEXTS = (
    "feed_card",
    "serp_card",
    "serp_filter",
    "card_card",
    "push_card",
    "saved_card",
    "dealer_card",
    "mail_card",
)

RATIO_EPSILON = 1e-6
"""Added to ratio denominators to avoid division by zero for inactive leads."""

SINGLE_EVENT_INTERVAL = 9999
"""Sentinel for the mean interval between events, in hours, when a history has only one event."""


@dataclass(frozen=True)
class EventSpec:
    """Event feature configuration, saved with a model to pin its feature columns."""

    event_types: tuple[str, ...] = EVENT_TYPES
    contexts: tuple[str, ...] = CONTEXTS
    window_hours: tuple[int, ...] = (12, 24, 72, 168, 336, 720)
    half_life_hours: tuple[int, ...] = (24, 168)
    session_gap_hours: int = 6
    never_seen_recency: float = 0.0
    ratio_types: tuple[str, ...] = EVENT_TYPES
    """Event types that also get a ratio-to-total feature, in column order. Types not in ``event_types`` are ignored."""

    def families(self) -> dict[str, dict[str, str]]:
        """Return the SQL formula for each feature, keyed by family and name."""
        type_labels = list(enumerate(map(column_label, self.event_types)))
        ratio_labels = [
            type_labels[self.event_types.index(event_type)]
            for event_type in self.ratio_types
            if event_type in self.event_types
        ]
        context_labels = list(enumerate(map(column_label, self.contexts)))
        min_half_life = min(self.half_life_hours)
        max_half_life = max(self.half_life_hours)
        return {
            "window_counts": {
                f"ev_{label}_c_{format_window_label(hours)}": _coalesce_zero(
                    f"_type{i}.within{hours}"
                )
                for hours in self.window_hours
                for i, label in type_labels
            },
            "window_flags": {
                f"ev_has_{format_window_label(hours)}": f"IF(anchor_us - _last_us <= {hours * MICROS_PER_HOUR}, 1, 0)"
                for hours in self.window_hours
            },
            "recency": {
                f"ev_{label}_r": f"nvl({_age_hours_sql(f'_type{i}_last_us')}, {self.never_seen_recency}D)"
                for i, label in type_labels
            },
            "volume": {"ev_cnt": _coalesce_zero("_typed_events")},
            "type_ratios": {
                f"ratio_{label}_to_total": _safe_ratio_sql(
                    f"_type{i}_events", "_typed_events"
                )
                for i, label in ratio_labels
            },
            "ctx_shares": {
                f"ctx_share_{label}": _coalesce_zero(
                    f"_context{i}_events / _context_events"
                )
                for i, label in context_labels
            },
            "summary": _SUMMARY_FORMULAS,
            "decay": {
                **{
                    f"ev_decay_sum_{h}h": _coalesce_zero(f"_decay{h}")
                    for h in self.half_life_hours
                },
                "decay_momentum_ratio": _safe_ratio_sql(
                    f"_decay{min_half_life}", f"_decay{max_half_life}"
                ),
            },
            "slots": {
                "slot_mode": "IF(_events IS NULL, 0, nvl(_top_slot.value, -1))",
                "last_src_slot": "nvl(_last_slot.value, -1)",
            },
            "mode_ratios": {
                "slot_mode_ratio": _coalesce_zero("-_top_slot.rank / _events"),
                "ctx_mode_ratio": _coalesce_zero("-_top_context.rank / _events"),
            },
            "variety": {
                "slot_nunique": _coalesce_zero("_slots"),
                "ctx_nunique": _coalesce_zero("_contexts"),
            },
            "labels": {
                "ctx_mode": f"IF(_events IS NULL, '0', nvl(_top_context.value, '{MISSING_LEVEL}'))",
                "last_ctx_seq": f"nvl(_last_context.value, '{MISSING_LEVEL}')",
                "last_event_type": f"nvl(_last_type.value, '{MISSING_LEVEL}')",
            },
        }

    def formulas(self) -> dict[str, str]:
        """Return the SQL formula for each feature, keyed by name, in column order."""
        return {
            name: sql
            for family in self.families().values()
            for name, sql in family.items()
        }

    def totals_behind(self, names: Iterable[str] | None = None) -> set[str]:
        """Return the aggregate columns required by the features in ``names`` (all by default)."""
        formulas = self.formulas()
        return set(
            re.findall(
                r"\b_\w+",
                " ".join(
                    formulas[name] for name in (formulas if names is None else names)
                ),
            )
        )

    def finish(
        self,
        totals_df: DataFrame,
        passthrough_columns: Iterable[str],
        names: Iterable[str] | None = None,
    ) -> DataFrame:
        """Select ``passthrough_columns`` from ``totals_df``, followed by the features in ``names`` (all by default)."""
        formulas = self.formulas()
        feature_exprs = (
            f"{formulas[name]} AS {name}"
            for name in (formulas if names is None else names)
        )
        return totals_df.selectExpr(*map(quoted, passthrough_columns), *feature_exprs)

    @classmethod
    def from_json(cls, settings: dict) -> "EventSpec":
        """Deserialize the output of ``dataclasses.asdict``. ``ratio_types`` defaults to all of the spec's event types."""
        settings = {"ratio_types": settings.get("event_types", EVENT_TYPES)} | settings
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in settings.items()}
        )


def format_window_label(hours: int) -> str:
    """Format a lookback window for use in column names, such as ``12h`` or ``7d``."""
    return f"{hours}h" if hours % 24 else f"{hours // 24}d"


def column_label(value: str) -> str:
    """Sanitize an event type or context for use in column names.

    Valid labels are returned unchanged. Other values are normalized and get a checksum suffix,
    because Spark column names are case-insensitive and values differing only in case would collide.
    """
    sanitized = re.sub(r"[^a-z0-9_]+", "_", value.lower())[:40]
    return (
        value
        if value and sanitized == value
        else f"{sanitized}_{zlib.crc32(value.encode()):08x}"
    )


def _coalesce_zero(sql: str) -> str:
    return f"nvl({sql}, 0)"


def _age_hours_sql(timestamp_column: str) -> str:
    return f"(anchor_us - {timestamp_column}) / {MICROS_PER_HOUR}"


def _safe_ratio_sql(numerator: str, denominator: str) -> str:
    return _coalesce_zero(f"{numerator} / ({denominator} + {RATIO_EPSILON}D)")


_SUMMARY_FORMULAS = {
    "ev_ctx": _coalesce_zero("_contexts"),
    "ev_slot": _coalesce_zero("_slots"),
    "ev_unique_types": _coalesce_zero("_types"),
    "ev_unique_days": _coalesce_zero("_days"),
    "ev_weekend_ratio": _coalesce_zero("_weekend_events / _events"),
    "ev_first_hours": _coalesce_zero(_age_hours_sql("_first_us")),
    "ev_last_hours": _coalesce_zero(_age_hours_sql("_last_us")),
    # Intervals between consecutive events sum to the total time span, so their mean needs no sort.
    "ev_avg_interval": _coalesce_zero(
        f"IF(_events = 1, {SINGLE_EVENT_INTERVAL}, (_last_us - _first_us) / {MICROS_PER_HOUR} / (_events - 1))"
    ),
    "ev_price_mean": _coalesce_zero("try_divide(_price_sum, _prices)"),
    "ev_price_std": (
        "IF(_price_min < _price_max,"
        " sqrt(greatest(_price_squares - pow(_price_drift, 2) / _prices, 0) / (_prices - 1)), 0)"
    ),
    "ev_price_min": _coalesce_zero("_price_min"),
    "ev_price_max": _coalesce_zero("_price_max"),
    "n_sessions": _coalesce_zero("_sessions"),
}

DEFAULT_SPEC = EventSpec()
