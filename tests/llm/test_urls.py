from rateseries.llm.urls import judge

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("block", "bad.net")]


def test_longest_rule_decides(spark):
    cases = {
        "http://Www.Example.ORG/es/1?x": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/es": ("example.org", "/es", "org/", "allow"),
        "http://example.org/en/12#a": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.org": ("a.org", "", None, "allow"),
        "http://x.bad.net?q=/": ("x.bad.net", "", "bad.net", "block"),
        "a://b://c/d": ("b:", "//c/d", None, "allow"),
        "no address": ("", "", None, "allow"),
        "x\n://É.org/\n?": ("É.org", "/\n", "org/", "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(url, "clash") for url in cases], "url string, host string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge(rows, RULES).collect()}
    assert found == cases


def test_no_rules(spark):
    rows = spark.createDataFrame([("http://a.b/",)], "url string")
    assert [r.verdict for r in judge(rows, [], otherwise="block").collect()] == ["block"]
