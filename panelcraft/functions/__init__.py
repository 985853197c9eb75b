"""Column-expression helpers shared by the operators."""

from panelcraft.functions.numeric import clean_numeric_text, coerce_numeric, safe_div, z
from panelcraft.functions.names import sanitize_name

__all__ = ["clean_numeric_text", "coerce_numeric", "safe_div", "z", "sanitize_name"]
