"""Extract the main text of web pages using per-host consensus on the article's DOM path.

Pages from the same host share templates. Each page scores its containers and votes for the path of the best one, such
as ``body>div.page>div.post-*``. Votes are aggregated per host in Spark, then every page is parsed again to extract the
text under its host's consensus path. This finds a short article next to a long sidebar even when scoring the page on
its own would select the wrong container.

Names such as ``sidebar`` exclude an element from the enclosing article and lower its own score. They never exclude the
selected container or its ancestors. Boilerplate that cannot be identified by name is detected by the same vote: it has
the same text at the same path on nearly all pages of a template.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    length,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from panelcast.functions.columns import alias_columns
from panelcast.llm.batches import iter_chunks, iter_rows
from panelcast.llm.frames import fits_broadcast, deduplicate_by_id, as_valid_text
from panelcast.llm.html_page import (
    CONTAINERS,
    HEADINGS,
    NOISE_TAGS,
    Element,
    Page,
    parse,
)
from panelcast.operators.skew import salted_join, with_group_totals
from panelcast.workspace import checkpoint

INHERITED_SCORE_RATIO = 0.6  # fraction of a container's score propagated to its parent
SCORE_BONUS = 2.0  # multiplier for article markup, applied again for a title directly followed by text
MENU_LINK_DENSITY = (
    0.75  # a list or div above this link density is treated as a menu or an advert
)
UNCERTAINTY_FACTOR = (
    0.25  # score multiplier for each noise element among a container and its ancestors
)
BOX_SHARE, BOX_PAGES = (
    0.8,
    5,
)  # minimum share and count of a template's pages for repeated text to be boilerplate

_NO_BOX = -1
_NUMBER = re.compile(r"\d+")
_HOST_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
)


def extract_main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_votes: int = 2,
    min_share: float = 0.01,
) -> DataFrame:
    """Return one row per page with its id, URL, article ``text``, ``n_chars`` and ``by_consensus``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed.
    Character references are decoded, whitespace and line breaks within a block are collapsed to one space, and blocks
    are joined with newlines.

    A path reaches consensus if most of the pages that contain it vote for it, and it gets at least ``min_votes`` votes
    and ``min_share`` of its host's votes. A host therefore has one consensus path per template, and at most
    ``1 / min_share``. A page with no consensus path or no host falls back to its own best container, the first one on
    a tie. Null or empty HTML produces empty text. Rows without an id are dropped, duplicate rows count once, and other
    columns are ignored.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must lie in (0, 1]")
    normalized = deduplicate_by_id(
        pages.select(id_col, url_col, html_col), id_col, html_col
    ).select(
        *alias_columns(
            id=col(id_col).cast("long"),
            url=make_valid_utf8(col(url_col).cast("string")),
            host=regexp_extract(lower(trim(as_valid_text(url_col))), _HOST_PATTERN, 1),
            html=as_valid_text(html_col),
        )
    )
    consensus = checkpoint(
        _get_consensus_paths(
            normalized.filter("host != ''").select("host", "html"), min_votes, min_share
        )
    )
    if fits_broadcast(
        consensus, 32 + octet_length("host") + 8 * (size("winners") + size("furniture"))
    ):
        joined = normalized.join(broadcast(consensus), "host", "left")
    else:
        joined = salted_join(normalized, consensus, ["host"], "id", "left")
    extracted = joined.mapInArrow(
        _extract_text_batches, "id long, url string, text string, by_consensus boolean"
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        col("id").alias(id_col),
        col("url").alias(url_col),
        "text",
        n_chars,
        "by_consensus",
    )


def _get_consensus_paths(
    pages: DataFrame, min_votes: int, min_share: float
) -> DataFrame:
    """Return each host's consensus path hashes (``winners``, most votes first) and boilerplate hashes (``furniture``)."""
    batch_counts = pages.mapInArrow(
        _count_path_votes, "host string, path long, box long, votes long, pages long"
    )
    counts = batch_counts.groupBy("host", "path", "box").agg(
        *alias_columns(votes=F.sum("votes"), pages=F.sum("pages"))
    )
    votes = col("votes")
    is_path = col("box") == _NO_BOX
    counts = checkpoint(counts.filter(votes >= when(is_path, 1).otherwise(BOX_PAGES)))
    paths = with_group_totals(
        counts.filter(is_path), ["host"], "path", cast=F.sum("votes")
    )
    consensus = paths.filter(
        (2 * votes > col("pages"))
        & (votes >= min_votes)
        & (votes >= min_share * col("cast"))
    )
    # Join consensus paths back to their path and box counts. No more boxes can qualify than a page contains.
    path_votes = consensus.select("host", "path", votes.alias("voters"))
    qualified = salted_join(counts, path_votes, ["host", "path"], "box").filter(
        votes >= BOX_SHARE * col("voters")
    )
    ranked = sort_array(collect_list(when(is_path, struct("votes", "path"))), asc=False)
    boilerplate = collect_list(when(~is_path, col("box")))
    return qualified.groupBy("host").agg(
        *alias_columns(winners=ranked["path"], furniture=boilerplate)
    )


class PageLayout:
    """A page's candidate article containers, indexed by path hash."""

    def __init__(self, html: str):
        self.page = parse(html)
        elements = self.page.elements
        _reclassify_noise(self.page)
        self.paths = [0]
        self.doubts = [0]
        excluded = [False]
        for element, segment in zip(elements[1:], _path_segments(elements[1:])):
            self.paths.append(
                xxhash.xxh3_64_intdigest(segment.encode(), self.paths[element.parent])
                >> 1
            )
            self.doubts.append(self.doubts[element.parent] + element.noise)
            declared_noise = (
                element.noise and element.tag in NOISE_TAGS and element.tag != "form"
            )
            excluded.append(
                excluded[element.parent] or element.hidden or declared_noise
            )
        self.blocks = [
            block for block in self.page.blocks if not excluded[block.element]
        ]

        def find_titled_containers(*tags: str) -> set[int]:
            return {
                self._container_of(title.element)
                for title, text in pairwise(self.blocks)
                if elements[title.element].tag in tags and not title.link_chars
                if self._container_of(title.element) == self._container_of(text.element)
            }

        self.titled = find_titled_containers("h1")
        # Within a noise element, only article-like containers and their descendants are candidates.
        self.article_like = find_titled_containers("h1", "h2")
        for index, element in enumerate(elements):
            if (
                element.declared
                or element.parent in self.article_like
                and not element.noise
            ):
                self.article_like.add(index)
        self.containers = {
            path: i
            for i, path in enumerate(self.paths)
            if self._is_container(i)
            and not excluded[i]
            and (not self.doubts[i] or i in self.article_like)
        }

    def best_path(self) -> int | None:
        """Return the path of the container with the most non-link text, discounted by depth, or None if there is none.

        A container nested in more noise elements than an article-like candidate can only beat it by containing the
        title, so a long comment thread never outscores a short article.
        """
        elements = self.page.elements
        scores = [0.0] * len(elements)
        for block in self.blocks:
            scores[block.element] += max(0, len(block.text) - 2 * block.link_chars)
        for index in range(len(elements) - 1, 0, -1):
            weight = (
                0
                if elements[index].noise
                else INHERITED_SCORE_RATIO if self._is_container(index) else 1
            )
            scores[elements[index].parent] += scores[index] * weight

        def adjusted_score(i: int) -> float:
            return (
                scores[i]
                * SCORE_BONUS ** (elements[i].declared + (i in self.titled))
                * UNCERTAINTY_FACTOR ** self.doubts[i]
            )

        def noise_rank(i: int) -> tuple[int, bool]:
            return self.doubts[i], self.doubts[i] > 0 and i not in self.titled

        best = 0
        for candidate in sorted(self.containers.values(), key=noise_rank):
            outranked = (
                noise_rank(candidate) > noise_rank(best)
                and best in self.article_like
                and scores[best]
            )
            if adjusted_score(candidate) > adjusted_score(best) and (
                not outranked or candidate in self.titled and best not in self.titled
            ):
                best = candidate
        return self.paths[self._widened(best)] if scores[best] else None

    def agreed_path(self, consensus_paths: Sequence[int]) -> int | None:
        """Return the first of the host's consensus paths that matches this page, or None.

        A page with a different template may contain such a path by chance. The path is skipped if the page's title and
        its own best container are elsewhere.
        """
        local_best = self.containers.get(self.best_path())
        for path in filter(self.containers.__contains__, consensus_paths):
            outer, inner = sorted([self.containers[path], local_best or 0])
            if local_best not in self.titled or self._inside(outer)[inner]:
                return path
        return None

    def text_under(self, path: int | None, boilerplate: Collection[int] = ()) -> str:
        inside = self._inside(self.containers.get(path))
        box_hashes = self.boxes_under(path) if boilerplate else {}
        blocks = (
            block
            for i, block in enumerate(self.blocks)
            if inside[block.element] and box_hashes.get(i) not in boilerplate
        )
        return "\n".join(block.text for block in blocks)

    def boxes_under(self, path: int | None) -> dict[int, int]:
        """Return a hash of path and text for each block in a box, keyed by block index.

        A box is a div or list containing less than half of the article's text. The article's own paragraphs are never
        included, however many pages repeat them.
        """
        elements = self.page.elements
        container = self.containers.get(path)
        inside = self._inside(container)
        chars = [0] * len(elements)
        in_box = [False]
        for block in self.blocks:
            chars[block.element] += len(block.text) * inside[block.element]
        chars = _subtree_sums(self.page, chars)
        for index, element in enumerate(elements[1:], 1):
            is_box = element.tag in ("div", "ol", "ul") and 2 * chars[index] < chars[0]
            in_box.append(inside[index] and (is_box or in_box[element.parent]))
        return {
            index: xxhash.xxh3_64_intdigest(
                block.text.encode(), self.paths[block.element]
            )
            >> 1
            for index, block in enumerate(self.blocks)
            if in_box[block.element]
        }

    def _is_container(self, index: int) -> bool:
        return index == 0 or self.page.elements[index].tag in CONTAINERS

    def _container_of(self, index: int) -> int:
        while not self._is_container(index):
            index = self.page.elements[index].parent
        return index

    def _inside(self, container: int | None) -> list[bool]:
        """Return a mask of the elements that contribute to a container's text."""
        inside = [container == 0]
        for index, element in enumerate(self.page.elements[1:], 1):
            inside.append(
                index == container or inside[element.parent] and not element.noise
            )
        return inside

    def _widened(self, container: int) -> int:
        """Expand ``container`` to its enclosing article element, or to an ancestor that adds little but the title."""
        elements = self.page.elements
        ancestor = container
        while elements[ancestor].in_article and elements[ancestor].tag != "article":
            ancestor = elements[ancestor].parent
        if elements[ancestor].in_article:
            return (
                ancestor
                if self.doubts[ancestor] == self.doubts[container]
                else container
            )
        chars = [0] * len(elements)
        title_chars = [0] * len(elements)
        for block in self.blocks:
            if self.doubts[block.element] == self.doubts[container]:
                (title_chars if elements[block.element].tag == "h1" else chars)[
                    block.element
                ] += len(block.text)
        chars = _subtree_sums(self.page, chars)
        title_chars = _subtree_sums(self.page, title_chars)
        while ancestor and not (title_chars[ancestor] and self._is_container(ancestor)):
            ancestor = elements[ancestor].parent
        eligible = (
            ancestor
            and self.doubts[ancestor] == self.doubts[container]
            and self.paths[ancestor] in self.containers
        )
        return (
            ancestor
            if eligible and INHERITED_SCORE_RATIO * chars[ancestor] <= chars[container]
            else container
        )


def _path_segments(elements: Sequence[Element]) -> Iterator[str]:
    """Yield each element's name with numbers replaced by wildcards, since they tend to differ between pages.

    Siblings whose names would then collide keep their numbers and get an occurrence index.
    """
    normalized_keys = [
        (element.parent, _NUMBER.sub("*", element.name)) for element in elements
    ]
    key_counts = Counter(normalized_keys)
    seen = Counter()
    for element, key in zip(elements, normalized_keys):
        seen[element.parent, element.name] += 1
        yield (
            key[1]
            if key_counts[key] == 1
            else f"{element.name}[{seen[element.parent, element.name]}]"
        )


def _subtree_sums(page: Page, values: Sequence[int]) -> list[int]:
    sums = list(values)
    for index in range(len(sums) - 1, 0, -1):
        sums[page.elements[index].parent] += sums[index]
    return sums


def _reclassify_noise(page: Page) -> None:
    """Update noise flags in place from content and position, since names can be misleading or uninformative.

    An element that is mostly links, ignoring headings, is noise, except for an unnamed list within an article or below
    a title, such as a reference list. An ambiguous name counts as noise only outside an article, and never on a
    section. An element containing the main element, or the title and most of the text, is never noise: some sites wrap
    everything in a form, or in a class such as ``content-sidebar-wrap``.
    """
    plain_chars, link_chars = [0] * len(page.elements), [0] * len(page.elements)
    for block in page.blocks:
        if page.elements[block.element].tag not in HEADINGS:
            plain_chars[block.element] += len(block.text) - block.link_chars
            link_chars[block.element] += block.link_chars
    plain_chars = _subtree_sums(page, plain_chars)
    main_counts, title_counts, article_counts = (
        _subtree_sums(page, [element.tag == tag for element in page.elements])
        for tag in ("main", "h1", "article")
    )
    titled = {
        element.parent
        for element in page.elements
        if element.tag == "h1" and plain_chars[element.parent]
    } - {0}
    list_link_chars = [0] * len(page.elements)
    for index in range(len(page.elements) - 1, 0, -1):
        element = page.elements[index]
        in_content = element.in_article or element.parent in titled
        element.noise |= element.doubtful and not (
            in_content or element.tag == "section"
        )
        if element.tag in ("ol", "ul") and in_content:
            list_link_chars[index] = link_chars[index]
        if element.noise and element.tag in (
            "article",
            "div",
            "form",
            "main",
            "section",
        ):
            has_article = (
                0 < title_counts[index] == title_counts[0]
                and article_counts[index] == article_counts[0]
            )
            element.noise = not (
                main_counts[index]
                or has_article
                and 2 * plain_chars[index] > plain_chars[0]
            )
            element.hidden &= element.noise
        elif element.tag in ("div", "ol", "section", "ul") and not (
            title_counts[index] or article_counts[index]
        ):
            menu_chars = link_chars[index] - (
                0 if element.doubtful else list_link_chars[index]
            )
            element.noise |= menu_chars > MENU_LINK_DENSITY * (
                link_chars[index] + plain_chars[index]
            )
        if not (element.noise and plain_chars[element.parent]):
            link_chars[element.parent] += link_chars[index]
            list_link_chars[element.parent] += (
                0 if element.noise else list_link_chars[index]
            )


def _count_path_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, per host and path, the ``pages`` containing it, its ``votes``, and the voting pages with each ``box``."""
    for batch in filter(len, batches):
        vote_counts, page_counts = Counter(), Counter()
        for chunk in iter_chunks([batch], "html"):
            for host, html in iter_rows(chunk, "host", "html"):
                layout = PageLayout(html)
                if (best_path := layout.best_path()) is not None:
                    vote_counts.update(
                        (host, best_path, box)
                        for box in {_NO_BOX, *layout.boxes_under(best_path).values()}
                    )
                    page_counts.update(
                        (host, path, _NO_BOX) for path in layout.containers
                    )
        if keys := list(page_counts | vote_counts):
            counts = {
                "votes": [vote_counts[key] for key in keys],
                "pages": [page_counts[key] for key in keys],
            }
            yield pa.record_batch(
                dict(zip(("host", "path", "box"), zip(*keys))) | counts
            )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html"):
        texts, by_consensus = [], []
        for html, consensus_paths, boilerplate in iter_rows(
            chunk, "html", "winners", "furniture"
        ):
            layout = PageLayout(html)
            path = layout.agreed_path(consensus_paths or ())
            texts.append(
                layout.text_under(
                    layout.best_path() if path is None else path, set(boilerplate or ())
                )
            )
            by_consensus.append(path is not None)
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "url": chunk["url"],
                "text": texts,
                "by_consensus": by_consensus,
            }
        )
