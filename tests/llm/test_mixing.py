import random

from pyspark.sql import functions as F

from tidepool.llm.mixing import fit_rates, learn_domains, learn_rates, mix, with_memberships


def corpus(spark, n=600):
    """Texts of three domains that share most words; half of them are labelled."""
    rng = random.Random(8)
    rows = []
    for i in range(n):
        domain = rng.choice(["code"] + ["news"] * 6 + ["talk"] * 3)
        rows.append((i, " ".join(rng.choice(["common", "words", f"{domain}word{rng.randint(1, 5)}", "here"]) for _ in range(rng.randint(5, 80))), domain))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, truth string")
    return docs, docs.where("doc_id % 2 = 0").select("doc_id", F.col("truth").alias("domain"))


def test_held_out_domains_are_recognised(spark):
    docs, labelled = corpus(spark)
    domains = learn_domains(docs, labelled)
    got = with_memberships(docs.where("doc_id % 2 = 1"), domains).toPandas()
    best = got[["p0", "p1", "p2"]].to_numpy().argmax(axis=1)
    assert ([domains.names[i] for i in best] == got["truth"]).mean() > 0.95
    assert abs(got[["p0", "p1", "p2"]].sum(axis=1) - 1).max() < 1e-9


def test_words_are_known_by_their_beginnings(spark):
    """Made-up texts: every telling word has an ending of its own, and the second language is rare."""
    rng, rows = random.Random(4), []
    for i in range(800):
        bad, rare = rng.random() < 0.2, rng.random() < 0.2
        common = [rng.choice(["calm", "words", "here"] if not rare else ["ruhige", "worte", "hier"]) for _ in range(30)]
        telling = [("schlimmes" if rare else "terrible") + f"{rng.randint(0, 10**6)}"] * bad
        rows.append((i, " ".join(common + telling), "bad" if bad else "good", rare))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, truth string, rare boolean")
    domains = learn_domains(docs, docs.where("doc_id % 2 = 0").selectExpr("doc_id", "truth AS domain"))
    got = with_memberships(docs.where("doc_id % 2 = 1"), domains).toPandas()
    bad = got[f"p{domains.names.index('bad')}"] > 0.5
    for rare in (True, False):
        assert (bad == (got["truth"] == "bad"))[got["rare"] == rare].mean() > 0.98


def test_rates_meet_the_targets(spark):
    docs, labelled = corpus(spark)
    targets = {"code": 0.3, "news": 0.4, "talk": 0.3}
    members, domains, rate = learn_rates(docs, labelled, targets)
    got = members.select("*", rate.alias("rate")).toPandas()
    assert (got["rate"] >= 0).all()
    for i, name in enumerate(domains.names):
        assert abs((got["rate"] * got["tokens"] * got[f"p{i}"]).sum() / got["tokens"].sum() - targets[name]) < 0.01
    mixed = mix(docs, labelled, targets).toPandas()
    assert (mixed["copies"] > 0).all() and (abs(mixed["copies"] - mixed["rate"]) < 1).all()


def test_targets_out_of_reach_keep_rates_bounded(spark):
    members = spark.createDataFrame([(10, 0.9, 0.1), (10, 0.8, 0.2)], "tokens int, p0 double, p1 double")
    rates = [r[0] for r in members.select(fit_rates(members, [0.0, 1.0])).collect()]
    assert all(0 <= r < 20 for r in rates)


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    labelled = spark.createDataFrame([(1, "a"), (7, "b"), (None, "b"), (6, None)], "doc_id bigint, domain string")
    assert mix(odd_docs, labelled.limit(0), {"a": 1}).count() == odd_docs.count()
    clashing = odd_docs.selectExpr("*", "1 AS p0", "2 AS tokens", "3 AS domain", "4 AS rate")
    got = mix(clashing, labelled, {"a": 0.5, "b": 0.5})
    assert got.columns == [*clashing.columns[:-1], "rate", "copies"] and got.count() > 0
    assert mix(no_docs, labelled, {"a": 1}).count() == 0
