"""Column-level building blocks: name normalisation, strict parsing, bands and labels.

Everything here returns built-in Spark ``Column`` expressions (or plain Python
strings for names), so it stays inside whole-stage code generation.
"""

from workpulse.functions.categorize import band, compare, flag, label
from workpulse.functions.names import snake_case, snake_case_all
from workpulse.functions.parsing import strict_int, trim_spaces

__all__ = ["band", "compare", "flag", "label", "snake_case", "snake_case_all", "strict_int", "trim_spaces"]
