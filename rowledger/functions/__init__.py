"""Column expressions shared by the sources, the sink and the audits.

Everything here builds JVM-side ``Column`` expressions, so it stays inside
whole-stage code generation and never round-trips rows through Python.
"""

from rowledger.functions.integers import idiv, strict_int
from rowledger.functions.text import (
    ABORT_MARKER,
    PLACEHOLDERS,
    batch_row_text,
    continuous_row_text,
    microbatch_row_text,
    parse_generator_text,
    render_row_text,
)

__all__ = [
    "ABORT_MARKER",
    "PLACEHOLDERS",
    "batch_row_text",
    "continuous_row_text",
    "microbatch_row_text",
    "parse_generator_text",
    "render_row_text",
    "idiv",
    "strict_int",
]
