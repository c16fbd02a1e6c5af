"""Synthetic HTML pages and the main text expected to be extracted from each."""

FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower fields lay under a foot of slow brown water."
SECOND_PARAGRAPH = "Farmers moved their herds to the ridge, where the old stone barns had stood empty for many years."
BOILERPLATE_TEXT = "This other sentence is also quite long and ends properly, yet it is no part of the story at all."
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>So.</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"Flood\n{FIRST_PARAGRAPH}\nSo.\n{SECOND_PARAGRAPH}"
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)

_COMMENTS_HTML = f"<article><p>{BOILERPLATE_TEXT}</article>" * 9
_COOKIE_NOTICE = (
    "We use cookies to improve your visit. By going on you accept our privacy policy."
)
_PAIR = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
_PAIR_TEXT = f"\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def _build_article_with_insert(inserted_html: str) -> str:
    return f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>{inserted_html}<p>So.</p><p>{SECOND_PARAGRAPH}</p></article>"


OUTER_BOILERPLATE_PAGES = [
    f"<header>{BOILERPLATE_TEXT}</header><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><aside><p>{BOILERPLATE_TEXT}</aside><footer>{BOILERPLATE_TEXT}",
    f"<main>{ARTICLE_HTML}<form><label>{BOILERPLATE_TEXT}</label><input></form></main><div><p>{BOILERPLATE_TEXT}</div>",
    f'<div class="cookieNotice">{BOILERPLATE_TEXT}</div><div class="post">{ARTICLE_HTML}</div><div class="side-bar"><p>{BOILERPLATE_TEXT}</div>',
    f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div>© 2025 Example. All rights reserved.</div>",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Privacy policy</table>",
    f"<header><h1>Site</h1><p>{BOILERPLATE_TEXT}</header><div>{ARTICLE_HTML}</div><div class=related-posts><p>{BOILERPLATE_TEXT}</div>",
    f'<article>{ARTICLE_HTML}</article><div class="related-posts">{f"<article><p>{BOILERPLATE_TEXT}</article>" * 3}</div>',
    f'<article>{ARTICLE_HTML}</article><div id="comments">{f"<p>{BOILERPLATE_TEXT}" * 200}</div>',
    f"<title>No</title><style>p{{}}</style><script>a='<p>No</p>'</SCRIPT>"
    f"<!-- <p>No --><svg><title/><text>No</svg>{ARTICLE_HTML}<!-- <p>",
    f'<div>{ARTICLE_HTML}</div><div class="sidebar-right">{f"<p>{BOILERPLATE_TEXT}" * 30}</div>',
    f"<header>{BOILERPLATE_TEXT}</header><main>{ARTICLE_HTML.replace('<h1>Flood</h1>', '<header><h1>Flood</h1></header>')}</main>",
    f'<script src="a.js"/>{ARTICLE_HTML}<script>no()</script>',
]

INNER_BOILERPLATE_PAGES = [
    f'<article>{ARTICLE_HTML}<section id="comments">{_COMMENTS_HTML}</section></article>',
    f"<article>{ARTICLE_HTML}<section><h2>Comments</h2>{_COMMENTS_HTML}</section></article>",
    f"<article>{ARTICLE_HTML}{_COMMENTS_HTML * 10}</article>",
    f"<article>{ARTICLE_HTML}<h2>2 responses to “Flood”</h2><h3>Ann</h3><p>{BOILERPLATE_TEXT}<h3>Bo</h3><p>{BOILERPLATE_TEXT}</article>",
    f"<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}<div class=ad>{BOILERPLATE_TEXT}</div>"
    f"<p>So.<p>{SECOND_PARAGRAPH}<p hidden>No</article>",
    _build_article_with_insert(
        "<div>Advertisement</div><div>This site uses cookies.</div>"
    ),
    _build_article_with_insert("<p>Advertisement</p>"),
    _build_article_with_insert(f"<div>{_COOKIE_NOTICE}</div>"),
    _build_article_with_insert(
        f'<div class="ad-slot wide mt-4"><p>{BOILERPLATE_TEXT} {BOILERPLATE_TEXT}</p></div>'
    ),
    _build_article_with_insert("<script src=//x.example/y/>track(1);</script>"),
    _build_article_with_insert('<script src="//x.example/y"/>track(1);</script>'),
    f"<article>{ARTICLE_HTML.replace('night,', 'night, <span class=ad>Buy boots!</span>')}</article>",
    f"<article>{ARTICLE_HTML.replace('So.', 'So. <a class=sponsored-link href=/x>Buy <i>boots</i></a>')}</article>",
    f"<article>{ARTICLE_HTML.replace('the ridge', '<a class=related-link href=/x>the ridge</a>')}</article>",
]

# Elements that can wrap the main content even though their class or tag suggests boilerplate.
WRAPPER_TEMPLATES = [
    "<form><article>{}</article></form>",
    "<form>{}</form>",
    '<body class="has-sidebar"><form><main>{}</main></form>',
    '<article class="post comments-open">{}</article>',
    '<article class="post tag-social category-advertising">{}</article>',
    '<div class="layout sidebar-right"><article>{}</article></div>',
    '<div class="layout sidebar-right">{}</div>',
    f'<div class="page has-sidebar no_comments"><article>{{}}</article><div class="sidebar"><p>{BOILERPLATE_TEXT}</div></div>',
    "<article><article>{}</article></article>",
]
_PAGE_TEMPLATES = [
    "{}",
    f"<nav>{NAV_LINKS_HTML}</nav>{{}}<footer><p>{BOILERPLATE_TEXT}</footer>",
    "{}<div>© 2025 Example</div>",
]
_BODIES = {
    ARTICLE_HTML: ARTICLE_TEXT,
    _PAIR: _PAIR_TEXT[1:],
    "<h2>Flood</h2>" + _PAIR * 10: "Flood" + _PAIR_TEXT * 10,
}

WRAPPED_LAYOUTS = {
    page.format(wrapper.format(body)): text
    for page in _PAGE_TEMPLATES
    for wrapper in WRAPPER_TEMPLATES
    for body, text in _BODIES.items()
}

OTHER_LAYOUTS = {
    f'<main><article><h1>Flood</h1><div class="text-widget">{_PAIR * 10}</div>': "Flood"
    + _PAIR_TEXT * 10,
    f'<article><h1>Flood</h1>{f"<div class=text-widget>{_PAIR}</div>" * 5}': "Flood"
    + _PAIR_TEXT * 5,
    f"<article><h1>Flood</h1></article><div>{_PAIR * 5}</div>": "Flood"
    + _PAIR_TEXT * 5,
    f"<article><h1>Newsletter</h1>{_PAIR}<h2>Discussion</h2><p>Few subscribe to it.": (
        f"Newsletter{_PAIR_TEXT}\nDiscussion\nFew subscribe to it."
    ),
    f"<article>{ARTICLE_HTML}<pre>a = 1 <span class=comment># One.</span></pre>": f"{ARTICLE_TEXT}\na = 1 # One.",
    f'<div><p>{FIRST_PARAGRAPH}<p>See <a href="/map">the whole map</a><p>{SECOND_PARAGRAPH}</div>': f"{FIRST_PARAGRAPH}\nSee the whole map\n{SECOND_PARAGRAPH}",
    f"<nav>{NAV_LINKS_HTML}</nav><div class=ad>{BOILERPLATE_TEXT}</div><article></article><footer><p>{BOILERPLATE_TEXT}</footer>": "",
    f"<footer><p>{BOILERPLATE_TEXT}</footer>": "",
}

LAYOUTS = (
    dict.fromkeys(OUTER_BOILERPLATE_PAGES + INNER_BOILERPLATE_PAGES, ARTICLE_TEXT)
    | WRAPPED_LAYOUTS
    | OTHER_LAYOUTS
)
