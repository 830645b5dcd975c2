"""A small table of labelled pages, invented for training: each page with the texts of its main blocks.

Some are written out. The others are put together at random from parts whose label is known, so that each kind of block
occurs among many neighbours. On half of them nothing marks the article, and names of elements may mislead.
"""

import random
from itertools import count

_LONG = "The river rose by two metres after a week of rain and flooded the lower fields near the old mill."
_MORE = "Farmers moved their animals to higher ground while the council opened the school hall to families."
_LAST = "Work on the new dam is to begin next spring, once the money has been agreed."

_WRITTEN_PAGES = (
    (
        f"<body><nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li><li><a href=/s>Sport</a></li></ul></nav>"
        f"<div class=ad>Buy cheap boots today.</div><article><h1>Flood at the mill</h1><p>{_LONG}</p><p>Yes.</p><p>{_MORE}</p></article>"
        f"<footer>&copy; The Valley Post. All rights reserved by the publisher.</footer></body>",
        ("Flood at the mill", _LONG, "Yes.", _MORE),
    ),
    (
        f"<body><header><h2>The Valley Post</h2><form>Search <button>Go</button></form></header><main><h1>After the rain</h1><p>{_MORE}</p>"
        f"<p>See <a href=/map>the map of closed roads</a>.</p><p>{_LAST}</p>"
        f"<p><a href=/r>Read the report on the dam</a>.</p><p><a href=/c>Costs</a></p></main><aside><h3>Most read</h3><p>{_LONG}</p></aside>"
        f"<section class=comments><h3>Comments</h3><p>I think that the council did well this time, thank you all.</p></section></body>",
        ("After the rain", _MORE, "See the map of closed roads.", _LAST, "Read the report on the dam.", "Costs"),
    ),
    (
        f"<body><div id=menu><a href=/>Start</a> <a href=/a>About</a></div><div><h1>Notes from the valley</h1><div>{_LONG}</div><div>{_LAST}</div>"
        f"<div>{_MORE}</div></div><div><a href=/1>Older notes</a></div><div><a href=/2>Newer notes</a></div>"
        f"<div class=cookie-notice>We use cookies to give you the best experience on this site and to count our visitors.</div></body>",
        ("Notes from the valley", _LONG, _LAST, _MORE),
    ),
    (
        f"<body><article><header><h1>Dam</h1></header><p>{_LAST}</p><ul><li>Cost</li><li><a href=/t>Time</a></li></ul><p>No.</p>"
        f"<div class=related><a href=/3>More on the dam</a></div></article><div class='sidebar'><p>{_MORE}</p></div>"
        f"<article><p>{_LONG}</p><p>It is over.</p><div class=comments><p>{_MORE} I was there.</p></div></article></body>",
        ("Dam", _LAST, "Cost", "Time", "No.", _LONG, "It is over."),
    ),
    (
        f"<body><p>{_MORE}</p><p>{_LONG}</p><p>{_LAST}</p><p><a href=/>Home</a> <a href=/t>Top</a></p><p><a href=/x>Terms</a></p></body>",
        (_MORE, _LONG, _LAST),
    ),
)

#: Names that say what an element holds, and names that only share a word with them.
_FURNITURE_NAMES = ("ad", "comments", "cookie-notice", "sidebar", "share-buttons", "related", "newsletter-signup", "menu")
_HALF_NAMES = ("share-price", "menu-review", "notice-period", "cookie-recipe", "promo-video", "social-history", "header-image", "related-work")
_FURNITURE_TAGS = ("nav", "footer", "aside", "form", "header")


def _random_pages(n: int, seed: int) -> list[tuple[str, tuple[str, ...]]]:
    draw = random.Random(seed)
    numbers = count()

    def say(least: int, most: int) -> str:
        """Words that occur nowhere else, as labels go by text."""
        return " ".join(f"w{next(numbers)}" for _ in range(draw.randint(least, most)))

    def link(text: str) -> str:
        return f"<p><a href=/>{text}</a></p>"

    def furniture(tags: tuple[str, ...] = _FURNITURE_TAGS) -> str:
        inside = "".join(draw.choice((link(say(1, 4)), f"<p>{say(1, 40)}</p>")) for _ in range(draw.randint(1, 3)))
        if draw.random() < 0.5:
            tag = draw.choice(tags)
            return f"<{tag}>{inside}</{tag}>"
        return f"<div class={draw.choice(_FURNITURE_NAMES)}>{inside}</div>"

    def menu() -> str:
        """Links with short lines between them."""
        return link(say(1, 4)) + "".join(f"<p>{say(1, 5)}</p>{link(say(1, 4))}" for _ in range(draw.randint(0, 3)))

    def article() -> tuple[str, list[str]]:
        """Everything in it is text, save for furniture and for short lines and links in elements with half a name."""
        html, kept = "", []
        for _ in range(draw.randint(1, 9)):
            kind, name = draw.random(), draw.choice(_HALF_NAMES)
            if kind < 0.12:
                html += furniture(_FURNITURE_TAGS[:-1])  # an article's header is its headline
            elif kind < 0.2:
                html += f"<div class={name}>{draw.choice((link(say(1, 4)), f'<p>{say(1, 5)}</p>'))}</div>"
            else:
                text = say(12, 40) if kind < 0.3 else say(1, 40) if kind < 0.6 else say(1, 8)
                html += f"<div class={name}><p>{text}</p></div>" if kind < 0.3 else link(text) if kind > 0.9 else f"<p>{text}</p>"
                kept.append(text)
        return f"<article>{html}</article>", kept

    def bare_text() -> tuple[str, list[str]]:
        """Sentences in no article, with short lines beside them."""
        kept = [say(1, 8)] if draw.random() < 0.7 else []
        for _ in range(draw.randint(1, 5)):
            kept += [say(12, 40), *([say(1, 8)] if draw.random() < 0.4 else [])]
        return "".join(f"<p>{t}</p>" for t in kept), kept

    pages = []
    for k in range(n):
        html, kept = article() if k % 2 else bare_text()
        around = [draw.choice((furniture, menu))() for _ in range(draw.randint(0, 4))]
        cut = draw.randint(0, len(around))
        pages.append(("".join([*around[:cut], html, *around[cut:]]), tuple(kept)))
    return pages


LABELLED_PAGES = (*_WRITTEN_PAGES, *_random_pages(400, seed=1))
