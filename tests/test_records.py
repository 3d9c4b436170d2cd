"""Parsers: validity rules and typed values on made-up lines with the usual dirt."""

from pyspark.sql import functions as F

from tidepool.functions import records as R


def rows(spark, lines):
    return spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "seq long, line string")


def test_scores(spark):
    lines = [" 62 ,chemistry, 89 ", "249,physics", "", None, "318,math,absent", "s270,physics,93",
             "64,math,57.0", "13,math,52,extra", "99999999999999999999,math,50", "5,Math,88.5"]
    got = {r.seq: (r.student_id, r.course, r.score) for r in R.valid_only(R.parse_scores(rows(spark, lines))).collect()}
    assert got == {0: (62, "chemistry", 89.0), 6: (64, "math", 57.0), 7: (13, "math", 52.0), 9: (5, "Math", 88.5)}


def test_score_text_keeps_text(spark):
    got = R.valid_only(R.parse_scores(rows(spark, ["1,a,88.0", "2,a, 100 "]), text_score=True)).collect()
    assert sorted(r.score for r in got) == ["100", "88.0"]


def test_classes(spark):
    lines = ["371, 8a ", "176", "176,", "x,7A", "12,7A,extra", None]
    got = {r.seq: (r.student_id, r["class"]) for r in R.valid_only(R.parse_classes(rows(spark, lines))).collect()}
    assert got == {0: (371, "8a"), 4: (12, "7A")}


def test_bids(spark):
    lines = ["1793606407786,b0-160,lot-1,54.21", " 17 , bidder ,lot-2, -3.50", "1793606407.786,b,l,1.0",
             "17,b,l,n/a", "17,b,l", "", None, "17,b,l,12"]
    got = {r.seq: (r.ts_ms, r.bidder, r.item, r.price) for r in R.valid_only(R.parse_bids(rows(spark, lines))).collect()}
    assert got == {0: (1793606407786, "b0-160", "lot-1", 54.21), 1: (17, "bidder", "lot-2", -3.5), 7: (17, "b", "l", 12.0)}


def test_pairs(spark):
    lines = ["a,1", "a, 2 ", ",3", "A,-7,x", "b", "b,1.5", "b,4294967296", "", None]
    got = {r.seq: (r.key, r.value) for r in R.valid_only(R.parse_pairs(rows(spark, lines))).collect()}
    assert got == {0: ("a", 1), 1: ("a", 2), 2: ("", 3), 3: ("A", -7)}


def test_word_ticks(spark):
    lines = ["", None, " ro , 1793606416116 ", "var", "x,abc", "y,12,extra"]
    got = {r.seq: (r.word, r.ts_ms) for r in R.valid_only(R.parse_word_ticks(rows(spark, lines))).collect()}
    assert got == {2: ("ro", 1793606416116), 5: ("y", 12)}


def test_employees_plain_and_csv(spark):
    # Made-up export lines.
    lines = ["id,name,age", "1,Xaya Morrow,50", " 6 , Ann Lee , 30 ", "# comment", "", "2,Bo,x34",
             '3,"Morrow, Xaya",44', "4,Cy", "5,小岚 王岑,29"]
    plain = {r.seq: (r.id, r.name, r.age) for r in
             R.valid_only(R.parse_employees_plain(rows(spark, lines).withColumnRenamed("seq", "line_no")).withColumnRenamed("line_no", "seq")).collect()}
    assert plain == {1: (1, "Xaya Morrow", 50), 2: (6, " Ann Lee ", 30), 8: (5, "小岚 王岑", 29)}
    lenient = {r.seq: (r.id, r.name, r.age) for r in R.parse_employees_csv(rows(spark, lines)).where("valid").collect()}
    assert lenient == {1: (1, "Xaya Morrow", 50), 2: (6, "Ann Lee", 30), 6: (3, "Morrow, Xaya", 44),
                       8: (5, "小岚 王岑", 29)}


def test_employee_lenient_rows_do_not_depend_on_selected_columns(spark):
    df = R.parse_employees_csv(rows(spark, ["1,a,3", "2,b,x", "3,c,4"])).where("valid")
    assert sorted(r.id for r in df.select("id").collect()) == [1, 3]


def test_clicks(spark):
    # Made-up click records: complete, number sent as text, escaped text, missing key, null value,
    # truncated, null message and an extra key.
    full = ('{"browserType":"Brüser","categoryID":31,"channelID":7,"city":"Novi","country":"Zembla",'
            '"entryTime":1790000001000,"leaveTime":1790000009000,"network":"光纤","produceID":-1.50,'
            '"province":"Zembla","source":"新闻 \\"7, 8\\"","userID":1e3}')
    as_text = full.replace('"channelID":7', '"channelID":"7"')
    escaped = full.replace('"source":"新闻', '"source":"\\u65b0\\u95fb')
    missing = full.replace('"city":"Novi",', "")
    null_value = full.replace('"city":"Novi"', '"city":null')
    extra = full[:-1] + ',"utm":"' + "x" * 5000 + '"}'
    single_quoted = full.replace('"city":"Novi"', "'city':'Novi'")
    lines = [full, as_text, escaped, missing, null_value, full[:60], None, extra, " " + full, single_quoted,
             full + " junk", full + full, full + "]", "[" + full + "]", full + ",{}"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "offset long, json string")
    parsed = R.parse_clicks(df)
    valid = {r.offset: r for r in parsed.where("valid").collect()}
    assert sorted(valid) == [0, 1, 2, 7, 8]
    assert valid[0].channelID == "7" and valid[1].channelID == "7" and valid[0].entryTime == "1790000001000"
    assert (valid[0].produceID, valid[0].userID) == ("-1.50", "1e3")
    assert valid[2].source == valid[0].source == '新闻 "7, 8"'
    reasons = {r.offset: r.reason for r in parsed.where(~F.col("valid")).collect()}
    assert reasons == {3: "missing or null key", 4: "missing or null key", 5: "malformed json", 6: "null record",
                       **{i: "malformed json" for i in range(9, 15)}}


def test_requests(spark):
    msgs = [(None, b"north,GET", "requests", 0, 1), (None, b"\xff\xfe,GET", "requests", 0, 2),
            (None, b"south", "requests", 0, 3), (None, b" west , post ,x", "requests", 1, 1), (None, b"", "requests", 1, 2)]
    df = spark.createDataFrame(msgs, "key binary, value binary, topic string, partition int, offset long")
    got = {(r.partition, r.offset): (r.region, r.method) for r in R.parse_requests(df).where("valid").collect()}
    assert got == {(0, 1): ("north", "GET"), (1, 1): ("west", "post")}
