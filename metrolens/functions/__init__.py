"""Column-expression helpers: every one returns a ``Column`` and stays inside
whole-stage code generation (no Python UDFs)."""

from metrolens.functions.numeric import nan_to_null, round_dp, safe_div, trunc_long
from metrolens.functions.text import clean_flag, indian_grouping, norm_key, split_pipe, strip_ws

__all__ = [
    "clean_flag", "indian_grouping", "nan_to_null", "norm_key", "round_dp",
    "safe_div", "split_pipe", "strip_ws", "trunc_long",
]
