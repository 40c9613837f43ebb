"""Column expressions shared by all operators; none of them runs Python per row."""

from tiegraph.functions.coding import (AGENT_PRIORITY, QUAD_NAMES, agent_from_ranks, fill_missing,
                                       parse_score, quad_class, quad_name)
from tiegraph.functions.dates import (elapsed_months, month_index, month_start, parse_date,
                                      period_number)
from tiegraph.functions.names import UNATTRIBUTED, attributed_label, specific_name

__all__ = [
    "AGENT_PRIORITY", "QUAD_NAMES", "UNATTRIBUTED", "agent_from_ranks", "attributed_label", "fill_missing",
    "elapsed_months", "month_index", "month_start", "parse_date", "parse_score", "period_number",
    "quad_class", "quad_name", "specific_name",
]
