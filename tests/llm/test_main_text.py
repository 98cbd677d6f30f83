from itertools import product
from math import exp

from tripmart.llm import main_text as m
from tripmart.llm.page_samples import labelled_pages


def test_held_out_pages():
    weights = m.default_weights()
    right = total = 0
    for page in labelled_pages(150, seed=77):
        nodes = m.parse(page)
        for node, chance in zip(nodes, m.marginals(nodes, weights)[0], strict=True):
            if node.text:
                total += 1
                right += node.main == (chance >= 0.5)
    assert right / total > 0.98


def test_marginals_equal_sums_over_all_labellings():
    nodes = m.parse("<div class=menu><ul><li>a<li>b</ul></div><article><p>c<p>d</article>")
    weights = {"tag li": -0.7, "tag p": 1.1, "pair 00": 0.3, "pair 11": 0.9, "pair 01": -0.4, "name menu": -1.0, "any": 0.2}
    totals, everything = [0.0] * len(nodes), 0.0
    for labels in product((0, 1), repeat=len(nodes)):
        score = sum(weights.get(f, 0.0) for n, x in zip(nodes, labels, strict=True) if x for f in m.features(n))
        score += sum(weights.get(f"pair {labels[n.parent]}{x}", 0.0) for n, x in [*zip(nodes, labels, strict=True)][1:])
        everything += exp(score)
        for i, x in enumerate(labels):
            totals[i] += x * exp(score)
    found = m.marginals(nodes, weights)[0]
    assert all(abs(a - b / everything) < 1e-9 for a, b in zip(found, totals, strict=True))


def test_whole_page():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script></head><body>
    <header><a href="/">Site</a></header><nav><ul><li><a href="/a">Home</a><li><a href='/b>c'>News</a></ul></nav>
    <div class="cookie-notice">We use cookies. Accept them all, please.</div>
    <article><h1>Title &amp; more</h1><p>First <b>bold</b> part,<br>next&nbsp;line.<!-- <p>not this</p> --><p>Second
    paragraph&#33;</article>
    <section id="comments"><div class="comment"><p>I liked this. It was a long and good read, with many words.</p></div></section>
    <form><input name=q><button>Send</button></form><aside class=sidebar><h3>Related</h3><p>Other story.</p></aside>
    <footer>&copy; Site</footer></body></html>"""
    assert m.main_text(page, m.default_weights()) == "Title & more First bold part, next line. Second paragraph!"
    assert m.main_text("", m.default_weights()) == ""
    assert m.main_text("<nav>a", m.default_weights()) == ""


def test_head_without_end_tag():
    head = "<html><head><meta charset=utf-8><title>T</title><template><p>Not this.</p></template><script>var t;</script>"
    article = "<article><p>First part.</p><p>Second part.</p></article>"
    for start in ("<body>", "", "<img src=a.png>", "<body><head>"):
        assert m.main_text(f"{head}{start}{article}</html>", m.default_weights()) == "First part. Second part."
    assert [text for node in m.parse(f"{head} Loose text<p>More") for _, text in node.text] == [" Loose text", "More"]


def test_stray_quotes_in_tags():
    texts = lambda page: [text for node in m.parse(page) for _, text in node.text]
    assert texts("""<p class="a"">One</p><p class="b"">Two</p>""") == ["One", "Two"]
    assert texts("""<p class='a''>One</p><p title=it's>Two</p><p data-q=a=">Three</p><p id="c>Four</p>""") == ["One", "Two", "Three", "Four"]
    assert texts("""<p title = "a>b" id='c>"d'>One</p><p class=>Two</p>""") == ["One", "Two"]


def test_odd_rows_and_deep_pages(spark):
    deep = "<div>" * 5000 + "<article><p>Deep text here.</p></article>"
    rows = [(1, "u", None), (None, None, "<article><p>Some text.</p></article>"), (3, "u", deep), (3, "u", deep), (4, "u", "<article>" + "<p>One two.</p>" * 30_000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = m.with_main_text(pages).collect()
    assert [r.n_chars for r in got] == [0, 10, 15, 15, 30_000 * 9 - 1]
    assert m.with_main_text(pages.limit(0)).count() == 0


def test_hand_written_pages():
    """Pages laid out by hand, not by the generator that the weights were trained on."""
    part = "The harbour opened again on Monday after the storm had passed over the coast, and ships left in the evening."
    p = f"<p>{part}</p>"
    menu = '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>'

    def text(body):
        page = f"<html><head><title>t</title></head><body>{menu}{body}<footer>Copyright 2024 Daily</footer></body></html>"
        return m.main_text(page, m.default_weights())

    assert text(f"<a name=top><article><h1>Storm</h1>{p * 6}</article>") == " ".join(["Storm", *[part] * 6])
    assert text(f"<article><a name=top><h1>Storm</h1>{p * 6}</article>") == " ".join(["Storm", *[part] * 6])
    assert text(f"<div>{p}</div>") == part
    assert text(p * 3) == " ".join([part] * 3)
    links = '<ul><li><a href="x">Harbour report of the year</a></li><li><a href="y">Coast guard notes</a></li></ul>'
    assert text(f"<article><h1>Storm</h1>{p}{links}{p}</article>") == f"Storm {part} Harbour report of the year Coast guard notes {part}"
    assert text(f"<article>{p}<!-->{p}<!---><p>Last <!-- not this --!>words stand here.</p></article>") == f"{part} {part} Last words stand here."
    comments = "<div><b>Uwe</b><p>Sehr guter Text, vielen Dank.</p></div><div><b>Ina</b><p>Das sehe ich anders als Sie.</p></div>"
    german = f'<div class="inhalt"><h1>Sturm</h1>{p * 3}</div><div class="kommentare">{comments}</div><div class="fusszeile">Impressum und Datenschutz</div>'
    assert text(german) == " ".join(["Sturm", *[part] * 3])
    assert text(f'<article><h1>Storm</h1>{p}</article><div id="respond"><p>Great piece, thank you for writing this.</p></div>') == f"Storm {part}"
