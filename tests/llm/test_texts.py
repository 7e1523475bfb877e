from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from tabulark.llm import chat, html_text, mixing, near_duplicates, quality, secret_scan, spot_signatures
from tabulark.llm.components import connected_components


def test_near_duplicates_match_all_pairs(spark, tmp_path):
    draw = random.Random(5)
    base = [draw.choice("red green blue white black grey pink cyan gold".split()) + str(draw.randint(0, 60)) for _ in range(90)]
    rows = [(1000, None), (1001, " \n"), (1002, "two words"), (1003, "TWO  words"), (None, "two words"), (1004, "é" * 20_000), (1004, "other text")]
    for i in range(150):  # copies of one made-up text with ever more of its words replaced
        words = [w if draw.random() > i / 1500 else f"new{draw.randint(0, 9999)}" for w in base]
        rows.append((i, " ".join(words)))
    documents = spark.createDataFrame(rows + [rows[10]], "doc_id long, text string").withColumn("component_id", F.lit("own"))
    found = near_duplicates.near_duplicates(documents, str(tmp_path), words=4, block_shingles=2000)
    found = {r.doc_id: r for r in found.collect()}

    sets = {}
    for doc_id, text in rows:
        own = set(near_duplicates.shingle_hashes(text, 4).tolist())
        if doc_id is not None and (doc_id not in sets or len(own) < len(sets[doc_id])):
            sets[doc_id] = own
    component = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {k: low if v == high else v for k, v in component.items()}
    assert {k: r.component_id for k, r in found.items() if k != 1004} == {k: v for k, v in component.items() if k != 1004}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())
    assert found[1000].n_shingles == 0 and found[1003].component_id == 1002 and len(set(component.values())) > 5


def unlike_first_texts(text, draw):
    """For each band of a text's sketch, a text that shares the band and little else."""
    words, found = text.split(), []
    runs = {int(near_duplicates.shingle_hashes(run, 4)[0]): run for run in (" ".join(words[i : i + 4]) for i in range(len(words) - 3))}
    lowest = {value >> 57: runs[value] for value in sorted(runs, reverse=True)}
    own = near_duplicates.sketch(near_duplicates.shingle_hashes(text, 4))
    width = near_duplicates.BAND_REGISTERS
    for band in range(near_duplicates.BANDS):
        at, other = slice(band * width, (band + 1) * width), None
        while other is None or (near_duplicates.sketch(near_duplicates.shingle_hashes(other, 4))[at] != own[at]).any():
            other = " ".join([f"f{draw.random()} " * 4 + lowest[bucket] for bucket in range(at.start, at.stop)])
        found.append(other)
    return found


def test_near_copies_meet_behind_unlike_first_texts(spark, tmp_path):
    draw = random.Random(3)
    text = " ".join(f"w{draw.randint(0, 10**6)}" for _ in range(1500))
    rows = [*enumerate(unlike_first_texts(text, draw)), (100, text), (101, text + " and an end of its own")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents, str(tmp_path), words=4).collect()}
    assert found == {**{i: i for i in range(near_duplicates.BANDS)}, 100: 100, 101: 100}


def test_components_of_a_chain_and_an_empty_graph(spark, tmp_path):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges, f"{tmp_path}/chain").collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50}
    assert connected_components(edges.limit(0), f"{tmp_path}/none").count() == 0


def test_repeated_words_by_brute_force():
    draw = random.Random(1)
    for _ in range(300):
        words = [draw.choice("abc") for _ in range(draw.randint(0, 25))]
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
        assert quality.repeated_words(words) == len(covered)


def test_quality_verdicts(spark):
    plain = "the cat and the dog were in a house that is not of this world but she had it for all to see"
    clean = [" ".join(random.Random(i).sample(plain.split() * 4 + [f"word{chr(97 + k % 26)}" for k in range(60)], 90)) for i in range(30)]
    noise = " ".join(f"item{i}$$$ ###" for i in range(80))
    rows = [(i, text, "en") for i, text in enumerate(clean)] + [(100, noise, "en"), (101, None, "en"), (102, "short", None), (103, "a b c d e f\n" * 9, "xx"), (104, clean[0], "xx")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("kept", F.lit(1))
    found = {r.doc_id: r.verdict for r in quality.judge(documents, quality.language_references(documents)).collect()}
    assert all(found[i].kept for i in range(30)) and found[104].kept and found[104].divergence is None
    assert not found[100].kept and not found[100].base_failed and found[100].divergence > 1
    assert found[101].base_failed and found[102].base_failed and found[103].base_failed and found[103].n_dup_lines == 8
    assert quality.judge(documents.limit(0), {}).count() == 0


def test_secrets():
    # All credentials here are made up for the test.
    text = 'é token = "abc12" Secret:"zq8Kp3Lx9" AKIA' + "Q7" * 9 + " " + "0af3" * 7 + " pwd: vR7!kq#92Lm; password is expired, password=" + "a" * 5
    found = [(s.kind, text[s.start : s.end]) for s in secret_scan.find_secrets(text)]
    assert found == [("assign", 'Secret:"zq8Kp3Lx9'), ("guess", "zq8Kp3Lx9"), ("access", "AKIA" + "Q7" * 9), ("hex", "0af3" * 7), ("guess", "vR7!kq#92Lm")]
    assert secret_scan.redact("a KEY b", [secret_scan.Span("x", 2, 5), secret_scan.Span("y", 3, 6)]) == "a [secret]b"
    costs = [secret_scan.guess_cost(v) for v in ("password", "P@ssw0rd1", "qwertyuiop", "19840312", "xK9$vTq2Lm")]
    assert max(costs[:4]) < 8 < costs[4] and secret_scan.find_secrets(None) == []


def test_secrets_in_longer_names_and_of_any_length():
    # All credentials here are made up for the test.
    key, long = "wJq7/K9mT2+xVb4Zr8Lp" * 2, "".join(random.Random(2).choices("abcdefgXYZ0123456789+/", k=5000))
    for name, value in (("AWS_SECRET_ACCESS_KEY=", key), ("DB_PASSWORD=", "T7$kq!9vLp"), ("dbPassword: ", "T7$kq!9vLp"), ("private_key: ", long)):
        text = f"x {name}{value} y"
        assert secret_scan.redact(text, secret_scan.find_secrets(text)) == f"x {name}[secret] y"


@pytest.mark.parametrize(("text", "clean"), [
    # All credentials here are made up for the test.
    ('password="Xk,9;vT(2)q!Lm4" x', 'password="[secret]" x'),
    ('password = "aB3$ xY9! kL2#"', 'password = "[secret]"'),
    ("DB_PASSWORD=T7$kq9vLpX! y", "DB_PASSWORD=[secret] y"),
    ("the password is T7$kq9vLpX. Then", "the password is [secret]. Then"),
    ("password: " + "*" * 300, "password: " + "*" * 300),
    ("password: " + "#$" * 300, "password: " + "#$" * 300),
    ('passphrase: "please choose a phrase of your own, and note it down"',) * 2,
    ('password="T7$kq9vLpX\n"', 'password="[secret]\n"'),
])
def test_secret_values_are_taken_whole(text, clean):
    assert secret_scan.redact(text, secret_scan.find_secrets(text)) == clean


def test_guess_cost_is_that_of_the_cheapest_way_to_cut_a_value():
    def part(value: str, start: int, end: int) -> float:
        text, costs = value[start:end], [math.inf]
        if text in secret_scan.PASSWORD_WORDS:
            costs.append(math.log10(secret_scan.PASSWORD_WORDS.index(text) + 1))
        if len(text) > 2 and any(text in row or text in row[::-1] for row in secret_scan.KEYBOARD_ROWS):
            costs.append(math.log10(len(secret_scan.KEYBOARD_ROWS) * 20 * len(text)))
        if len(text) > 2 and len(set(text)) == 1:
            costs.append(math.log10((10 if text.isdigit() else 26) * len(text)))
        costs += [math.log10(2 * n) for n in range(2, len(text) + 1) if len(text) % n == 0 and n <= start and text == value[start - n : start] * (len(text) // n)]
        return min(min(costs) + math.log10(2), math.log10(10 if text.isdigit() else 26) if len(text) == 1 else math.inf)

    draw = random.Random(4)
    for _ in range(150):
        value = "".join(draw.choices(["a", "b", "7", "abc", "love", "the", "qwe", "77"], k=4))[:10]
        cuts = [[0, *inner, len(value)] for n in range(len(value)) for inner in itertools.combinations(range(1, len(value)), n)]
        cheapest = min(sum(part(value, *ends) for ends in itertools.pairwise(cut)) for cut in cuts)
        assert secret_scan.guess_cost(value) == pytest.approx(cheapest), value


STORY = "The story goes on for a while and then some more. " * 3


@pytest.mark.parametrize("html", [
    f'<div class="content has-sidebar"><p>{STORY}</div><div class="sidebar">About</div>',
    f'<article class="post category-social"><p>{STORY}</article>',
    f'<article id="search-tips"><p>{STORY}</article><div class="comments"><article>{STORY * 9}</article></div>',
    f'<form id="page"><div class="menu">Home</div><div class="text"><p>{STORY}</div></form>',
    f"""<article><div data-x="{'<b>x</b>' * 300}"><p>{STORY}</div></article>""",
    f"<article><p {' '.join(f'a{i}={chr(34)}{i}>{chr(34)}' for i in range(1500))}>{STORY}</article>",
    f'<script data-a="<x>">var a = "z"</script><article>{STORY}</article>',
    f'<div class="cookie-wall"><main><h1>{STORY}</h1></main></div><div class="cookie-notice">{STORY * 5}</div>',
])
def test_no_name_or_attribute_costs_an_article_its_text(html):
    page = html_text.Page(f"<html><body>{html}</body></html>")
    assert page.text(page.best_path()) == STORY.strip()


def test_articles_keep_all_sections_and_notices_are_none():
    text = lambda html: (page := html_text.Page(html)).text(page.best_path())
    assert text(f'<article><section class="intro">First</section><section class="text">{STORY}</section></article>') == f"First\n{STORY.strip()}"
    assert text('<article><h1></h1></article><div class="ad">Buy this</div><div class="sidebar">About me</div>') == ""
    assert text("<p>a <b and c < d") == "a <b and c < d"
    assert text('<a ="<a ' * 100_000 + f"><article>{STORY}</article>").endswith(STORY.strip())


def test_articles_are_read_where_their_host_has_them(spark):
    page = lambda body, comment: (
        f'<html><head><title>t</title><script>x="</p>"</script></head><body class="page-9"><header>Site</header><nav><a href=/>Home</a></nav>'
        f'<div class="post-12 entry"><h1>Head &amp; line</h1>{body}<div class="share">Share</div></div><div class="talk"><p>{comment}</p></div><footer>f</footer></body></html>'
    )
    rows = [(i, "https://a.example/x", page(f"<p>Long  enough\n text {i} to win here<p>Second", "nice")) for i in range(5)]
    rows += [(9, "https://a.example/y", page("<p>Short", "a very long comment " * 9)), (10, None, None), (11, "x", "<p>plain &lt;b&gt;<br>end"), (11, "x", "")]
    found = [(r.page_id, r.text, r.n_chars) for r in html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    texts = {(i, f"Head & line\nLong enough text {i} to win here\nSecond") for i in range(5)}
    texts |= {(9, "Head & line\nShort"), (10, ""), (11, "plain <b>\nend"), (11, "")}
    assert {(i, text) for i, text, _ in found} == texts and all(n == len(text) for _, text, n in found) and len(found) == 9


@pytest.mark.parametrize("weights", [
    {"a": 1}, {"a": 5, "b": 3, "c": 2}, {"a": 0.001, "b": 70, "c": 13.3, "d": 9}, {str(i): 1 + (i * 7919 % 1009) ** 1.37 for i in range(1000)}
])
def test_sources_stay_within_a_block_of_their_exact_weights(spark, weights):
    total, slots = sum(weights.values()), 40_000
    rows = [(source, path, int(slots * weights[source] / total) + 3) for source, path in mixing.merges(weights).items()]
    plan = spark.createDataFrame(rows, "source string, path array<struct<first: boolean, own: long, both: long>>, blocks int")
    plan = plan.select("source", "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long"))).alias("block"))
    found = plan.select("source", "block", mixing.slot("path", "block").alias("slot")).where(f"slot < {slots}").toPandas()
    assert sorted(found["slot"]) == list(range(slots))  # every slot is taken once
    share = found["source"].map(weights) / total
    # Blocks are half of what the mix promises to keep to.
    assert (found["block"] - found["slot"] * share).abs().max() < 2 and (found["block"] + 1 - (found["slot"] + 1) * share).abs().max() < 2


def test_mixing_keeps_every_document(spark):
    rows = [(i, "x" * (i % 50), "big" if i % 3 else "small", i) for i in range(900)] + [(None, None, None, 0), (5, "x" * 5, "big", 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, block int")
    found = mixing.mix_sources(documents, {"big": 1, "small": 1}, 0.1, block_chars=500).toPandas()
    assert len(found) == len(rows)
    start = found[found["position"] < 40].groupby("source", dropna=False)["text"].apply(lambda own: own.str.len().sum())
    assert abs(start["big"] - start["small"]) < 500 + 50
    assert mixing.mix_sources(documents.limit(0), {}, 1.0).count() == 0


def test_only_the_longest_snapshots_stay(spark):
    # Made-up chat turns.
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye <|im_end|>"), (None, None)]
    rows = [(conv, at, *turns[at]) for conv, length in ((1, 2), (2, 4), (3, 4), (4, 3)) for at in range(length)]
    rows += [(5, 0, "assistant", "hi"), (5, 0, "assistant", "hi"), (None, 0, "user", "lost")]
    found = {r.conv_id: r for r in chat.render_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert {k: (r.n_turns, r.copies) for k, r in found.items()} == {2: (4, 2), 5: (1, 1)}
    assert found[2].chat == (
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\nbye < |im_end|><|im_end|>\n<|im_start|>unknown\n<|im_end|>\n"
    )


def test_conversations_with_nulls_are_equal_if_their_texts_are(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", None), (2, 0, None, "user"), (3, 0, "user", ""), (4, 0, None, None), (4, 1, "user", "x" * 500_000), (5, 0, "unknown", "")]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: (r.n_turns, r.copies) for r in chat.render_chats(conversations).collect()}
    assert found == {1: (1, 2), 2: (1, 1), 4: (2, 1)}
    assert chat.render_chats(conversations.limit(0)).count() == 0


def test_spot_signatures_follow_common_words(spark):
    rows = [(1, "The quick fox is a brown animal"), (2, "the QUICK, fox is a brown animal!"), (3, "quick fox"), (4, None), (5, "..."), (6, "the quick fox jumps " * 9000)]
    found = spot_signatures.with_signatures(spark.createDataFrame(rows, "doc_id long, text string"))
    sets = {r.doc_id: r.signatures for r in found.collect()}
    assert sets[1] == sets[2] and len(sets[1]) == 2 and len(sets[3]) == 2 and sets[4] == sets[5] == [] and len(sets[6]) == 1
    pairs = spark.createDataFrame([([1, 2, 3], [2, 3, 4]), ([], []), ([1], list(range(50))), ([1], [])], "a array<long>, b array<long>")
    assert [r[0] for r in pairs.select(spot_signatures.likeness("a", "b")).collect()] == [0.5, 1.0, 0.0, 0.0]
