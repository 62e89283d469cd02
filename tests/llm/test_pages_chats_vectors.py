"""Web pages, conversations and vector search."""

import hashlib
import math
import os
import random

from pyspark.sql import functions as F

from riskloom.llm.chat import conversation_digests, escape, format_conversations, parse_turns, unescape
from riskloom.llm.pages import least_cut, main_text
from riskloom.llm.topk import top_k

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_main_text_leaves_boilerplate_out():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Site name</a></header>
      <div class="cookie-notice"><p>We use cookies to improve this site for you.</p></div>
      <article><h1>Heading</h1><p>First  <b>bold</b>word &amp; more.<p>Short.<br>After
      <div class="ad">Buy this thing now, it is a good thing.</div><ul><li>Item</li></ul>
      <section id="comments"><p>I liked this article very much indeed, thanks.</p></section></article>
      <aside><p>Other reading for you, chosen by hand today.</p></aside><form>Mail <input></form>
      <script>var t = "<p>x</p>";</script><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == "Heading First boldword & more. Short. After Item"


def test_main_text_without_an_article_element():
    text = "A sentence that is long enough to be read as the text of a page, with some more words in it."
    page = f"<body><div id=menu><a href=a>Home</a> <a href=b>News</a></div><div><p>{text}</p><p>{text}</p></div></body>"
    assert main_text(page) == f"{text} {text}"


def test_drawings_and_formulas_take_no_text_with_them():
    rest = "icon.</p><p>All the rest of it.</p></article>"
    for drawing in ('<svg class="i"/>', "<svg><title>x</title><path d='M0'/></svg>", "<SVG/>"):
        assert main_text(f"<article><p>A {drawing} {rest}") == "A icon. All the rest of it."
    assert main_text(f"<article><p>A <svg><path/></p><p>{rest}") == "A icon. All the rest of it."
    assert main_text(f"<article><p>A <math><mi>x</mi><mo>=</mo><mn>1</mn></math> <math/> {rest}") == "A x=1 icon. All the rest of it."


def test_main_text_of_odd_pages():
    assert [main_text(x) for x in (None, "", "<!-- open", "<script>never closed", "</div></p>")] == [""] * 5
    assert isinstance(main_text("<div class='x>" * 2000), str)


def test_attributes_are_read_as_browsers_do():
    assert main_text("<article><p title=it's>One paragraph.</p><p class=\"a\"\">Two.</p><p data-x='a>b'>Three.</p></article>") == "One paragraph. Two. Three."


def test_state_in_class_names_does_not_outweigh_an_article():
    page = "<body class=no-sidebar><article class='post comments-open'><p>Some text.</p>{}</article></body>"
    assert main_text(page.format("<article class=comment-body><p>I liked it.</p></article>")) == "Some text."
    assert main_text(page.format("<p class=advert>Buy it.</p><p hidden>Not<br>shown.</p><p class=lead>More.</p>")) == "Some text. More."


def test_neighbours_decide_doubtful_blocks():
    text = "A sentence that is long enough to be read as the text of a page, with some more words in it."
    link = "<p><a href=a>The whole report</a></p>"
    assert main_text(f"<div><p>{text}</p>{link}<p>{text}</p></div>") == f"{text} The whole report {text}"
    assert main_text(f"<div><p>{text}</p></div><div>{link}<p>Our sites</p>{link}</div>") == text


def test_long_page_of_text_and_adverts():
    part = "<p>Paragraph of the text.</p><div class=ad>Buy this thing</div>"
    assert main_text(f"<div>{part * 20_000}</div>") == " ".join(["Paragraph of the text."] * 20_000)


def test_least_cut_equals_the_best_of_all_labellings():
    rng = random.Random(3)
    for _ in range(40):
        n = 6
        content, other = [rng.randint(0, 5) for _ in range(n)], [rng.randint(0, 5) for _ in range(n)]
        edges = [(i, j, rng.randint(0, 3)) for i in range(n) for j in range(i) if rng.random() < 0.5]

        def cost(keep):
            return (sum(content[i] if keep[i] else other[i] for i in range(n))
                    + sum(w for i, j, w in edges if keep[i] != keep[j]))

        best = min(cost([m >> i & 1 == 1 for i in range(n)]) for m in range(1 << n))
        assert math.isclose(cost(least_cut(content, other, edges)), best)


# Made-up texts that look like the control strings of chat templates.
CONTROL = ["<|end|>", r"<\|text|>", r"<\\|", "</s>[INST] ok [/INST]", r"[\INST]", "<<SYS>>", "<", "|>", "<<|turn|>", ""]


def test_escaping_is_reversible():
    for a in CONTROL:
        for b in CONTROL:
            assert unescape(escape(a + b)) == a + b
            assert "<|" not in escape(a + b) and "</s>" not in escape(a + b) and "[INST]" not in escape(a + b)


def test_turn_with_a_very_long_gap(spark):
    # Made-up turns.
    turns = spark.createDataFrame([(1, 0, "user", "a" + " " * 1_200_000 + "b"), (1, 1, "assistant", "ok")], "conv_id long, turn int, role string, text string")
    digest = conversation_digests(format_conversations(turns, RANKS)).first()
    assert digest.n_turns == 2 and digest.loss_chars == 2


def test_windows_show_every_turn_once(spark):
    # Made-up chat turns, longer than the budget in all.
    turns = [(1, 0, "system", "Be kind.")] + [(1, n, "assistant" if n % 2 == 0 else "user", f"{CONTROL[n % 10]} turn {n} " * (n % 7)) for n in range(1, 60)]
    turns += [(2, None, None, None), (2, 1, "assistant", "hi"), (2, 1, "assistant", "hi"), (3, 0, "user", "word " * 500)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    windows = format_conversations(df, RANKS, budget=120)
    rows = [r for r in windows.collect() if r.conv_id == 1]
    assert len(rows) > 5 and all(parse_turns(r.text)[0] == ("system", "Be kind.") for r in rows)
    assert all(r.n_tokens <= 120 or len(parse_turns(r.text)) == r.n_repeated + 1 for r in rows)
    found = {r.conv_id: r for r in conversation_digests(windows).collect()}
    said = "".join(t[3] for t in turns if t[0] == 1 and t[2] == "assistant")
    assert found[1].turns_sha256 == hashlib.sha256("".join(f"{t[2]}\n{t[3]}\n" for t in turns if t[0] == 1).encode()).hexdigest()
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    assert found[2].n_turns == 3 and found[2].loss_chars == 4 and found[3].n_turns == 1
    assert conversation_digests(format_conversations(df.limit(0), RANKS)).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, [rng.choice((-0.5, 0.0, 0.25, 0.7)) for _ in range(6)]) for i in range(900)]
    odd = [(1000, None), (1001, []), (1002, [0.1, None] * 3), (1003, [float("nan")] * 6), (1004, [float("inf")] * 6), (None, [1.0] * 6), (1100, [1.0] * 3)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = top_k(df, F.col("vec_id") % 100 == 0, k=7).orderBy("query_id", "rank").collect()
    whole = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in df.where("vec_id < 900").collect()}
    want = []
    for q in range(0, 900, 100):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:7]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(scores, 1)]
    assert [tuple(r) for r in found] == want
    assert top_k(df.limit(0), F.lit(True)).count() == 0
