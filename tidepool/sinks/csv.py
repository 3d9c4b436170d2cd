"""CSV output that writes values exactly, with standard quoting.

Values are written untrimmed and lines end at ``\\n`` alone, so a carriage return is part of a value.
Null is written as a control character and ``N``, so it stays distinct from the empty string (written as
``""``) and from any word. Reading with the same options gives back exactly the values that were written.
Where no value is null, :data:`FILLED_CSV_OPTIONS` keep even the text that would stand for null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Options that make a CSV write and read round-trip values exactly.
EXACT_CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\x01N",
    "lineSep": "\n",
}
# For columns without nulls that hold no line breaks: a line break stands for null, so no text does.
FILLED_CSV_OPTIONS = {**EXACT_CSV_OPTIONS, "nullValue": "\n"}


def write_csv(df: DataFrame, path: str, sep: str = ",", single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV at ``path``; ``single_file`` writes one file after a parallel computation."""
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).option("sep", sep).options(**EXACT_CSV_OPTIONS).csv(path)
