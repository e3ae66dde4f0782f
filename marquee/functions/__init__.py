"""Reusable column expressions (text cleaning, bands)."""
from marquee.functions.text import (
    NO_TOPIC,
    NULL_WORDS,
    capitalize_letter_runs,
    clean_text,
    strip_html,
    strip_ws,
)

__all__ = [
    "NO_TOPIC",
    "NULL_WORDS",
    "capitalize_letter_runs",
    "clean_text",
    "strip_html",
    "strip_ws",
]
