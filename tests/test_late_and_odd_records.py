"""Late records, text after a JSON object, quotes inside plain fields, empty topics."""

from pyspark.sql import functions as F

from creditflow.functions.json_codec import with_decoded_application
from creditflow.operators.applications import typed_lines

TOPIC = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
# A made-up application.
PAYLOAD = '{"ID":"C1","Outstanding_Debt":10.5,"Credit_Mix":"Good","Num_Credit_Card":2,"Interest_Rate":3}'


def test_text_after_the_object_is_malformed(spark):
    good = [PAYLOAD, PAYLOAD + " \n", PAYLOAD[:-1] + ',"x":{"a":{}}, "y":"} z"}', PAYLOAD.replace("10.5", "NaN")[:-1] + ',"x":{}, "y":1}']
    bad = [PAYLOAD + " junk", PAYLOAD + PAYLOAD, PAYLOAD + "," + PAYLOAD, PAYLOAD + "]", PAYLOAD + "}"]
    df = spark.createDataFrame([(x.encode(), x in bad) for x in good + bad], "value binary, bad boolean")
    for row in with_decoded_application(df).select("bad", "app.*").collect():
        assert row.malformed == row.corrupt == row.bad
        assert (row.ID is None) == row.bad


def test_fields_are_counted_as_the_parser_splits_them(spark):
    def line(**fields):
        own = {0: "C1", 6: "2", 7: "3", 13: "Good", 14: "809,98"} | {int(k[1:]): v for k, v in fields.items()}
        return ";".join(own.get(i, "x") for i in range(15))

    lines = [line(), line(f1='5" pipe', f3='6" pipe'), line(f2='"say ""a;b"""'), line(f2='"' + "a;" * 500_000 + '"'), "C1;2;3"]
    df = spark.createDataFrame([("f", i + 2, x) for i, x in enumerate(lines)], "source_file string, line_no long, line string")
    rows = typed_lines(df).orderBy("line_no").select("n_fields", "valid", F.col("ID")).collect()
    assert [(r.n_fields, r.valid) for r in rows] == [(15, True)] * 4 + [(3, False)]
