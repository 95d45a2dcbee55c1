"""The main text of web pages. All pages are made up for these tests."""

import pytest
from pyspark.sql import functions as F

from quire.llm import html


def prose(seed, words):
    return " ".join(f"w{seed * 1000 + n}" for n in range(words)) + "."


def texts_of(spark, pages, host="h.example"):
    """The extracted texts of pages that share a host, in order."""
    rows = [(n, f"http://{host}/{n}", page) for n, page in enumerate(pages)]
    found = html.extracted(spark.createDataFrame(rows, "page_id int, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var x = "</p>";</script></head><body><!-- <p>no</p> -->
<header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>{top}
<h1>Title {n} &amp; more</h1><p class="share-hint">Tell your friends</p><p><b>First &lt;{n}&gt;
  part<br>goes on<p>Second {n}<table><tr><td>a<td>{n}</table><aside>side</aside><form>f<input></form><ul><li>x{n}<li>y{n}</ul>
<section id=comments><p>reader says</section>{end}<footer>&copy; foot</footer></body></html>"""


@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_of_made_up_pages(spark, tag):
    rows = [(n, f"http://H.example/{n}", PAGE.format(n=n, top=f"<{tag}>", end=f"</{tag}>")) for n in range(12)]
    rows += [(90, None, None), (91, "http://h.example/", ""), (92, "x", "plain <p>text"), (92, "x", "plain <p>text")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").withColumn("host", F.lit("own"))
    found = {r.page_id: r for r in html.extracted(pages).collect()}
    assert html.extracted(pages).count() == len(rows)
    for n in range(12):
        blocks = [f"Title {n} & more", f"First <{n}> part goes on", f"Second {n}", f"a {n}", f"x{n}", f"y{n}"]
        assert found[n].text == "\n\n".join(blocks) and found[n].n_chars == len(found[n].text)
    assert found[90].text == found[91].text == "" and found[92].text == "plain\n\ntext"
    assert html.extracted(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page", [
    '<body class="single has-sidebar"><p>{}</p></body>',
    '<div class="content-with-sidebar"><h1>{}</h1><div class=sidebar>links</div></div>',
    '<article class="post tag-social"><p>{}</p></article><div class=ad>Buy</div>',
    '<main id=search><p>{}</p></main>',
    '<div class="related"><article>Teaser</article></div><main><p>{}</p></main>',
    '<span class="post-social">{}</span><p class=share>Tell</p>',
])
def test_names_do_not_drop_what_holds_the_article(page):
    assert html.main_text(page.format(prose(1, 40))) == prose(1, 40)


def test_wrapper_tells_constant_texts_from_slots(spark):
    pages = [f"<article><p class=tag>Same</p><p>{n}</p>" + "<p class=x>odd</p>" * (n == 3) + "</article>" for n in range(10)]
    found = texts_of(spark, pages)
    assert found[4] == "4" and found[3] == "3\n\nodd"


@pytest.mark.parametrize("page", [
    "<div><p>{0}</p><p>{1}</p></div><article>Teaser</article>",
    "<main><p>{0}</p><p>{1}</p><article>Teaser</article></main><div>Outside</div>",
    "<h1>{0}</h1><article><p>{1}</p></article>",
    "<p>{0}</p><article><h1>Title</h1><p>{1}</p></article>",
])
def test_article_element_does_not_hide_the_rest_of_the_story(page):
    found = html.main_text(page.format(prose(1, 40), prose(2, 40)))
    assert prose(1, 40) in found and prose(2, 40) in found and "Outside" not in found


def test_long_advert_beside_a_short_article_stays_out():
    assert html.main_text(f"<div class=ad>{prose(1, 40)}</div><article><h1>Title</h1><p>Short</p></article>") == "Title\n\nShort"


def test_headings_and_copies_are_not_template(spark):
    recipe = "<div>Site</div><h1>Cake {0}</h1><h2>Ingredients</h2><ul><li>{0} eggs</ul><div class=end>Legal</div>"
    assert texts_of(spark, [recipe.format(n) for n in range(12)]) == [f"Cake {n}\n\nIngredients\n\n{n} eggs" for n in range(12)]
    assert texts_of(spark, ["<article><h1>Title</h1><p>Story</p></article>"] * 12) == ["Title\n\nStory"] * 12


STORY, REMARK = prose(1, 40), prose(2, 90)


@pytest.mark.parametrize("page", [
    f"<head><title>T</title><body><p>{STORY}</p>",
    f"<head><meta charset=utf-8><p>{STORY}</p>",
    f"<svg class='i'/><p>{STORY}</p>",
    f"<svg><path d='M0'/><p>{STORY}</p>",
    f"<form action=/><nav>Menu</nav><div><p>{STORY}</p></div></form>",
    f'<article data-title="The hidden valley"><p>{STORY}</p></article>',
    f'<article class="prose hidden lg:block"><p>{STORY}</p></article>',
    f"<a title='it's here'></a><p>{STORY}</p><p title='x'></p>",
    f"<header>Site</header><p>{STORY}</p>",
    f"<article><p>{STORY}</p><div class=comments><p>{REMARK}</p></div></article>",
    f"<div class=post><p>{STORY}</p></div><section id=comments><p>{REMARK}</p></section>",
    f"<div class=sidebar><p>{REMARK}</p></div><main><p>{STORY}</p></main>",
    f"<p hidden>no</p><p style='display: none'>no</p><p>{STORY}</p>",
])
def test_only_the_story_is_extracted(page):
    assert html.main_text(page) == STORY


def test_deep_and_long_pages(spark):
    deep = "<div>" * 3000 + "{}" + "</div>" * 3000
    long = "<article>" + "".join(f"<p>{prose(n, 50)}</p><h3>Part</h3>" for n in range(3000)) + "</article>"
    found = texts_of(spark, [deep.format("one"), deep.format("two"), long])
    assert found[:2] == ["one", "two"]
    assert found[2] == "\n\n".join(f"{prose(n, 50)}\n\nPart" for n in range(3000))


@pytest.mark.parametrize("blocks", [20, 70, 300])
def test_constant_notices_are_template_on_pages_of_any_length(spark, blocks):
    body = lambda n: "".join(f"<{t}>{prose(n * 500 + i, 5)}</{t}>" for i in range(blocks) for t in [("p", "h3", "pre")[i % 3]])
    found = texts_of(spark, [f"<div class=top>Read our terms</div>{body(n)}<div class=end>Call us</div>" for n in range(4)])
    assert found == ["\n\n".join(prose(n * 500 + i, 5) for i in range(blocks)) for n in range(4)]


def test_wrapper_finds_the_article_where_nothing_is_named(spark):
    side = "<div class=u><ul><li><a href=/>{0} home</a></ul></div><div class=v>Buy {0}</div>"
    page = side + "<div class=w><h1>{1}</h1><p>{2}</p></div><div class=x>By {0}</div>"
    stories = [(prose(n, 3), prose(n, 2 if n == 5 else 60)) for n in range(8)]
    assert texts_of(spark, [page.format(n, *story) for n, story in enumerate(stories)]) == ["\n\n".join(s) for s in stories]


def common_nodes(a, b):
    """Nodes in the largest mapping of two nested trees ``(kind, children)``, by trying every choice."""
    def forests(left, right):
        if not left or not right:
            return 0
        both = 1 + forests(left[0][1], right[0][1]) + forests(left[1:], right[1:]) if left[0][0] == right[0][0] else 0
        return max(both, forests(left[1:], right), forests(left, right[1:]))

    return 1 + forests(a[1], b[1])


def test_alignment_is_the_largest_mapping():
    import json
    import random

    random.seed(3)

    def tree(depth):
        return (random.choice("abc"), [tree(depth - 1) for _ in range(random.randint(0, 3))] if depth else [])

    def listed(top):
        nodes, queue = [(-1, "html")], [(0, c) for c in top[1]]
        for parent, (kind, children) in queue:
            nodes.append((parent, kind))
            queue += [(len(nodes) - 1, c) for c in children]
        return nodes

    for _ in range(200):
        one, other = tree(3), tree(3)
        left, right = listed(one), listed(other)
        partners = html.aligned(json.dumps(left), json.dumps(right))
        assert sum(p >= 0 for p in partners) == common_nodes(one, other)
        for at, partner in enumerate(partners[1:], 1):
            if partner >= 0:
                assert left[at][1] == right[partner][1] and partners[left[at][0]] == right[partner][0]
