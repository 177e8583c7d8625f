import html
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import make_prose
from wattledger.llm import html_text, queries
from wattledger.llm.html_blocks import parse_blocks
from wattledger.llm.html_examples import make_synthetic_example
from wattledger.llm.lstm import BiLstm

# The article, comments and advert are synthetic test data.
ARTICLE = [
    "Council approves the new river bridge",
    "After three years of argument, the town council voted on Monday to replace the old crossing "
    "with a wider bridge that has room for bicycles and for people on foot.",
    "What happens next",
    "Work is due to start in the spring. A ferry will carry commuters while the road is closed, "
    "and the engineers expect to finish within eighteen months.",
    "Nobody objected.",
]
PARTS = {
    "story": "<h1>{}</h1><p>{}</p><h2>{}</h2><p>{}</p><p>{}</p>".format(*ARTICLE),
    "menu": "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>",
    "remark": "<p>I have lived by that river all my life and I doubt it will be done on time.</p>",
    "offer": "Save forty percent on garden furniture this weekend only, while stocks last.",
}
LAYOUTS = [
    "<header><h1>The Daily Reed</h1><nav>{menu}</nav></header><main><article>{story}</article>"
    "<section id=comments><h3>Comments</h3><article>{remark}</article>{remark}</section></main>"
    "<aside><p>{offer}</p></aside><footer>&copy; The Daily Reed</footer>",
    "<div id=cookieBanner>We use cookies. <button>Accept</button></div>"
    "<div class=top-menu>{menu}</div><div class='wrap has-sidebar'>"
    "<div class=post-content>{story}<div class=ad-slot>{offer}</div></div>"
    "<div class=sidebar><p>{offer}</p>{menu}</div></div><div class=comment-list>{remark}</div>",
    "<div>{menu}</div><div>{story}</div><div>{menu}</div><div>&copy; All rights reserved.</div>",
    "<div class=x1>{menu}</div><div class=x2><div class=zq>{story}</div></div>"
    "<form><label>Your address</label><input><button>Sign up</button></form>",
    "<table><tr><td>{menu}<tr><td>{menu}<td>{story}<tr><td>&copy; The Daily Reed</table>",
    "<form id=pageForm><div class=menu>{menu}</div><div class=content>{story}</div></form>",
    "<article>{story}<p class=ad>{offer}</p></article><ol class=commentlist><li>{remark}</ol>",
    "{story}",
]


@pytest.fixture(scope="module")
def labeller(spark, sample_folder):
    return html_text.train_labeller(
        queries.read_table(spark, sample_folder, "pages"), max_sample_pages=50
    )


def extract_texts(table, labeller, pages):
    df = table([(page, "x") for page in pages], "html string, text string")
    return [
        row[0]
        for row in df.select(html_text.extract_main_text("html", labeller)).collect()
    ]


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        ("<p>a<b>b</b> &amp;\n\t c&#233;&nbsp;<i>d</i><br>e<p>f", ["ab & cé d e", "f"]),
        (
            "<title>t</title><script>a='</p><p>'</script><style>p{}</style><!-- <p>c -->x",
            ["x"],
        ),
        ("<div>a<div>b</div>c</div><hr>d</p>e</span>", ["a", "b", "c", "d", "e"]),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><svg><text>s</text></svg>",
            ["a", "b", "c"],
        ),
        (
            "<p>1 < 2 &amp;lt; 3<noscript><p>no</p></noscript> <a href='",
            ["1 < 2 &lt; 3"],
        ),
        ("<div>" * 50_000 + "deep", ["deep"]),
        (
            f"<![odd]>a&#{'0' * 5_000}98;&#{'9' * 5_000};<![",
            ["ab\N{REPLACEMENT CHARACTER}"],
        ),
    ],
    ids=["inline", "unseen", "nested", "table", "broken", "deep", "hostile"],
)
def test_parse_blocks_extracts_text(markup, texts):
    assert [block.text for block in parse_blocks(markup)] == texts


def test_omitted_end_tag_does_not_increase_path_depth():
    first, second = parse_blocks("<div class=postBody><p><b>one<p><a>two</a>")
    assert first.path == {"div", ".post", ".body", "p", "b", ">p"}
    assert second.path == {"div", ".post", ".body", "p", "a", ">p"}
    assert (first.container, second.link_share) == (second.container, 1)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(5, 3, rng)
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    features = rng.normal(size=(9, 5))
    offsets = np.array([0, 2, 2, 8, 9])
    labels = np.array([1, 0, 0, -1, 1, 1, 0, 1, 0])

    def compute_loss():
        logits = network.logits(network.embed(features), offsets)
        return (np.logaddexp(0, logits) - labels * logits)[labels >= 0].mean()

    for name, gradient in network.gradients((features, offsets, labels)).items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        base_loss = compute_loss()
        network.weights[name] += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        ), name


def test_held_out_accuracy_on_unseen_layouts_and_vocabulary(labeller):
    rng = random.Random(99)
    words = make_prose(5_000, "held out").split()
    pages, labels = zip(*(make_synthetic_example(words, rng) for _ in range(300)))
    assert (
        np.concatenate(labeller.label(pages)) == np.concatenate(labels)
    ).mean() > 0.98


def test_extracts_article_from_handwritten_layouts(table, labeller):
    pages = [
        f"<html><body>{layout.format(**PARTS)}</body></html>" for layout in LAYOUTS
    ]
    assert extract_texts(table, labeller, pages) == ["\n\n".join(ARTICLE)] * len(
        LAYOUTS
    )


def test_handles_edge_case_pages(table, labeller):
    paragraphs = [make_prose(40, seed) for seed in range(5_000)]
    long_page = (
        "<nav><a>Home</a></nav><article><p>" + "<p>".join(paragraphs) + "</article>"
    )
    pages = [
        None,
        "",
        " <br> ",
        f"<nav>{PARTS['menu']}</nav>",
        "Just text.",
        "Just text.",
        long_page,
    ]
    assert extract_texts(table, labeller, pages) == [""] * 4 + ["Just text."] * 2 + [
        "\n\n".join(paragraphs)
    ]


def test_handles_empty_input(table):
    pages = table([], "html string")
    assert (
        extract_texts(table, html_text.train_labeller(pages, made_up_pages=20), [])
        == []
    )


def test_query_extracts_exact_article_text(spark, sample_folder):
    def build_expected_row(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        texts = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        ]
        text = "\n\n".join(filter(None, texts))
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(f"{sample_folder}/pages.parquet").to_pylist()
    assert sorted(queries.page_texts(spark, sample_folder).collect()) == sorted(
        map(build_expected_row, pages)
    )
