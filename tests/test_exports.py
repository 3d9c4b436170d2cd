"""CSV exports with separators of their own; all records are made up."""

import os

import pytest

from tidepool.plans.exports import import_event_notes


def export(folder, *records):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"export-{len(os.listdir(folder))}.csv"), "w", newline="") as file:
        file.write("".join(f"{r}\x1e" for r in ("id|name|info|count", "# comment | \"record\"", *records)))


def test_texts_come_back_exactly(spark, scratch):
    folder = os.path.join(scratch, "in")
    export(folder, '1|"a"|"x|y\x1ez"|5', '2|"a"|"say ""hi"" \\"|', '3|""|""|7', '3|""|""|7')
    export(folder, '4|"#n"|"  line\r\nbreak\n "|-1', '5|"a"|"#no comment"|', '6|"a"||0')
    expected = [(1, "x|y\x1ez", 5), (2, 'say "hi" \\', None), (3, "", 7), (3, "", 7), (4, "  line\r\nbreak\n ", -1), (5, "#no comment", None), (6, None, 0)]
    assert sorted(map(tuple, import_event_notes(spark, folder).collect())) == expected


def test_a_record_that_does_not_fit_fails_the_job(spark, scratch):
    folder = os.path.join(scratch, "in")
    export(folder, '1|"a"|"b"|many')
    with pytest.raises(Exception, match="(?i)malformed"):
        import_event_notes(spark, folder).collect()
