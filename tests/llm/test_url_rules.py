import random

from storefold.llm.url_rules import RULES, judge_urls


def by_force(host, path, rules):
    fitting = [(len(h + p), len(h), h + p, v) for h, p, v in rules
               if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return max(fitting)[2:] if fitting else (None, "allow")


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_many_rules_are_exact_for_all_urls(spark):
    draw = random.Random(8)
    host = lambda: ".".join(draw.choice(["a", "b", "cc", "d-d"]) for _ in range(draw.randrange(1, 5)))
    path = lambda: "/" + "".join(draw.choice(["x/", "yy/", "z"]) for _ in range(draw.randrange(4)))
    rules = list({(h, p): (h, p, draw.choice(["allow", "block"]))
                  for h, p in ((host(), path()) for _ in range(300))}.values())
    urls = [(host(), path()) for _ in range(3000)]
    found = judge_urls(pages(spark, [f"http://{h}{p}?q" for h, p in urls]), rules=rules).collect()
    assert all((r["rule"], r["verdict"]) == by_force(*urls[r["page_id"]], rules) for r in found)


def test_parts_of_odd_urls(spark):
    urls = ["HTTPS://WWW.Example.COM/en/1#x?y", "a://b://c/d", "no scheme.com/", None, "", "x://",
            "http://notexample.com/en/", "http://site.net?a=/es/", "http://\u00c4.net/fr/\n2"]
    found = [tuple(r)[1:] for r in judge_urls(pages(spark, urls)).orderBy("page_id").collect()]
    assert found == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("b:", "//c/d", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("notexample.com", "/en/", "com/", "allow"),
        ("site.net", "", None, "allow"), ("\u00c4.net", "/fr/\n2", "net/fr/", "block")]
    assert judge_urls(pages(spark, urls).limit(0), rules=RULES).count() == 0
