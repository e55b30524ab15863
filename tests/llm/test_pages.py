"""Main text of pages; all pages are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from vitrine.llm import page_text
from vitrine.llm.page_trees import judged_elements, kept_text, parsed

SENTENCES = [f"The {a} {b} of the town was seen by many people, and {c} said so." for a in ("old", "new", "tall") for b in ("mill", "bridge", "gate") for c in ("some", "most")]


def test_misnested_tags_and_references():
    root = parsed("<body><p><b>One&amp;two<br><p>th<i>r</i>ee <!-- no --><script>x = '</p>'</script><ul><li>a<li>b</ul> &lt;end")
    assert kept_text(root, [], []) == "One&two three a b <end"


def test_attributes_are_read_whole():
    root = parsed(
        """<p data-hidden="false">See <a href="/wiki/Hidden_Markov_model" title="The hidden cost">the model</a>
        <a href=/hidden/way>and way</a> <b hidden>not</b><b class=x hidden="">this</b><b aria-hidden='true'>nor</b></p>
        <p width="9" data-testid="footer" ID = main class='post "body"'>end</p>"""
    )
    assert kept_text(root, [], []) == "See the model and way end"
    assert [e.names for e in judged_elements(root) if e.tag == "p"] == [{"p"}, {"p", "main", "post", "body"}]


def test_names_about_other_elements_are_left_out():
    root = parsed("<body class='no-sidebar menu'><article class='has-comments post'>x</article></body>")
    assert [e.names for e in judged_elements(root)] == [{"article", "post"}]


def test_left_out_elements_take_all_below_along():
    root = parsed("<div><p>a</p><p>b</p></div><div><p>c</p></div>")
    elements = judged_elements(root)
    odds = {"a": 1.0, "b": -1.0, "c": 1.0}
    scores = [odds[e.children[0]] if e.tag == "p" else (2.0 if len(e.children) == 2 else -3.0) for e in elements]
    assert kept_text(root, elements, scores) == "a"


def test_copies_do_not_crowd_out_training_pages(spark):
    rows = [(f"<p>{k % 50}</p>" if k < 15_000 else f"<p>{k}</p>",) for k in range(15_150)] + [(None,)]
    chosen = [r.html for r in page_text.training_pages(spark.createDataFrame(rows, "html string")).collect()]
    assert len(chosen) == len(set(chosen)) == page_text.TRAINING_PAGES


def test_model_separates_unseen_layouts(spark):
    article = "".join(f"<p>{' '.join(SENTENCES[k : k + 4])}</p>" for k in range(0, 16, 4))
    page = f"""<header><a href=/>Home</a></header><div class=sidebar><ul><li><a href=x>Next</a></ul></div>
        <article><h1>Town news</h1>{article}</article><div class=comments><p>I was there too.</p></div><footer>Imprint</footer>"""
    rows = [(k, "u", page, "x") for k in range(20)] + [(21, None, None, "x"), (22, "u", "", "x"), (22, "u", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    model = page_text.trained(pages)
    trees = page_text.flat_trees(model)
    right = total = 0
    for seed in range(60):
        labels, values = zip(*page_text.labelled_elements(*page_text.composed_page(SENTENCES, random.Random(10_000 + seed))), strict=True)
        right += int(((page_text.log_odds(np.array(values), trees) > 0) == (np.array(labels) > 0)).sum())
        total += len(labels)
    assert right / total > 0.9
    found = {r.page_id: r.text for r in page_text.main_text(spark, pages).collect()}
    assert found[0].startswith("Town news The old mill") and "there too" not in found[0] and "Imprint" not in found[0] and "Next" not in found[0]
    assert found[21] == found[22] == ""
    assert page_text.main_text(spark, pages.limit(0)).count() == 0


def test_articles_are_found_in_uncommon_layouts(spark):
    text = " ".join(SENTENCES[:6])
    links = "".join(f"<li><a href=x>Page {k}</a></li>" for k in range(6))
    pages = {
        f"<body class='no-sidebar'><main><p>{text}</p><p>{text}</p></main></body>": f"{text} {text}",
        f"<body class='single sidebar'><nav><a href=/>Home</a></nav><article class='has-sidebar'><p>{text}</p></article></body>": text,
        f"<body><div class=text>{text}<br>{text}</div></body>": f"{text} {text}",
        f"<body><article><p>{text} <span class='ad'>Buy now</span></p><p>{text} <a class=share href=x>Share</a></p></article></body>": f"{text} {text}",
        f"<body><div><ul>{links}</ul></div><article><h1>Town</h1><p>{text}</p></article></body>": f"Town {text}",
    }
    rows = [(k, "u", html) for k, html in enumerate(pages)]
    rows += [(100 + k, "u", f"<article><p>{' '.join(SENTENCES[k % 9 :])} {k}.</p></article>") for k in range(60)]
    found = {r.page_id: r.text for r in page_text.main_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[k] for k in range(len(pages))] == list(pages.values())
