"""Extract the main text of web pages by removing the boilerplate that pages of the same host share.

The token streams of a host's pages (both words and layout tokens) are concatenated, and a suffix array finds the long
substrings shared by distinct pages. Text they cover is treated as the site template and removed; unique text is kept.
Repetition cannot detect reader comments, or any boilerplate on a single-page host, so markup rules are applied next.
"""

import pickle
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_intdigest

from tillsight.functions.columns import column
from tillsight.llm import tallies
from tillsight.llm.batches import (
    split_batches_by_size,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    to_utf8_bytes,
)
from tillsight.llm.html_blocks import Block, parse_html_blocks
from tillsight.llm.skew import with_partition_count
from tillsight.llm.suffix_array import max_covering_counts, substring_counts

MIN_TOKENS = 8
SHARD_PAGES, SHARD_BYTES = 128, 8 * 2**20

_OUTPUT_SCHEMA = "page_id long, url string, text string, n_repeated_blocks long, n_marked_blocks long"
_PARSED_SCHEMA = """page_id long, url string, host string, host_bytes long, shards long, shard long,
    is_counted boolean, blocks binary"""
_SLOT_COUNT_COLUMNS = ("pages", "words", "link_words", "covered", "covered_in_slot")
_SLOT_SCHEMA = f"slot long, {' long, '.join(_SLOT_COUNT_COLUMNS)} long, reach array<long>, host string, shard long"
# Sentinel that sorts before every real slot.
_WHOLE_PAGE_SLOT = -1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# A layout slot is template if at least this many pages have it and repeats among them cover this share of its words.
_SLOT_PAGES, _COVERED_SHARE = 3, 0.6
# A slot found on this share of the host's pages is exempt from the page minimum, and repeats in other slots count too.
_SLOT_PAGE_SHARE = 0.3
# In other slots, a block is template if it repeats on this many pages and on this share of the pages with its slot.
_STOCK_PAGES, _STOCK_SHARE = 3, 0.5
_MENU_SHARE = 0.7


def extract_main_text(
    pages: DataFrame,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_tokens: int = MIN_TOKENS,
    shard_pages: int = SHARD_PAGES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``(page_id, url, text)`` per row, with counts of the blocks removed as repeats and then by markup rules.

    The text is the article's blocks, one per line, with character references decoded and whitespace collapsed.
    An article that other pages copy or quote is kept. A host larger than ``shard_pages`` or ``shard_bytes`` is split
    into shards, each with its own suffix array. Shards are only units of work: substring counts (keyed by a 64-bit
    hash) and slot counts are summed over the host before any block is classified. A slot is evaluated against the
    pages that have it, so three pages are enough to detect a section's template regardless of host size.

    Null or empty HTML yields empty text. Pages without a URL are grouped as one host, and duplicate pages are counted
    once. Every row is returned, even if its key is null or duplicated, and empty input yields empty output. Pages of
    any length and nesting depth are parsed in full. Other columns are ignored.
    """
    rows = pages.select(
        column(key).cast("long").alias("page_id"),
        column(url).cast("string").alias("url"),
        to_utf8_bytes(html).alias("html"),
        extract_host(column(url)).alias("host"),
    )
    host_stats = rows.groupBy("host").agg(
        F.count("*").alias("pages"), F.sum(F.length("html")).alias("host_bytes")
    )
    shard_count = F.ceil(
        F.greatest(F.col("pages") / shard_pages, F.col("host_bytes") / shard_bytes)
    )
    large_hosts = host_stats.select(
        "host", "host_bytes", shard_count.alias("shards")
    ).filter(F.col("shards") > 1)
    with_shard_count = with_partition_count(rows, large_hosts, ["host"], "shards")
    salted = with_shard_count.withColumn(
        "shard", F.pmod(F.xxhash64("page_id", "url"), "shards")
    )
    # Sort so that a retried task assigns each duplicate of a page to the same shard as before.
    parsed = salted.sortWithinPartitions("page_id", "url", "html").mapInArrow(
        _parse_pages, _PARSED_SCHEMA
    )
    # All four passes reuse this shuffle.
    shards = parsed.repartition("host", "shard").groupBy("host", "shard")

    def list_hash_prefixes(shard: pa.Table) -> pa.Table:
        host_shard = _get_host_shard(shard, shard_bytes)
        return (
            host_shard.heads(_build_site(shard).hashes(min_tokens))
            if host_shard
            else tallies.EMPTY_TALLIES
        )

    def count_substrings(shard: pa.Table, prefixes: pa.Table) -> pa.Table:
        host_shard = _get_host_shard(shard, shard_bytes)
        return (
            host_shard.tails(*_build_site(shard).substrings(min_tokens), prefixes)
            if host_shard
            else tallies.EMPTY_TALLIES
        )

    def count_slots(shard: pa.Table, repeats: pa.Table) -> pa.Table:
        host_shard = _get_host_shard(shard, shard_bytes)
        site = _build_site(shard)
        page_counts = (
            site.host_counts(host_shard, repeats, min_tokens)
            if host_shard
            else site.own_counts(min_tokens)
        )
        slots = site.slots(page_counts, min_tokens)
        host, shard_id = (shard[name][0].as_py() for name in ("host", "shard"))
        return slots.append_column("host", [[host] * len(slots)]).append_column(
            "shard", [[shard_id] * len(slots)]
        )

    def extract_shard(shard: pa.Table, slots: pa.Table) -> pa.Table:
        texts, n_repeated, n_marked = zip(*_build_site(shard).texts(slots))
        columns = {
            "text": pa.array(texts, pa.string()),
            "n_repeated_blocks": n_repeated,
            "n_marked_blocks": n_marked,
        }
        return pa.table({"page_id": shard["page_id"], "url": shard["url"], **columns})

    prefix_tallies = tallies.group_by_bucket(
        shards.applyInArrow(list_hash_prefixes, tallies.TALLY_SCHEMA)
    )
    duplicate_prefixes = tallies.find_duplicate_prefixes(prefix_tallies).groupBy(
        "host", "shard"
    )
    suffix_tallies = tallies.group_by_bucket(
        shards.cogroup(duplicate_prefixes).applyInArrow(
            count_substrings, tallies.TALLY_SCHEMA
        )
    )
    repeats = tallies.find_duplicate_keys(prefix_tallies, suffix_tallies)
    slots = shards.cogroup(repeats.groupBy("host", "shard")).applyInArrow(
        count_slots, _SLOT_SCHEMA
    )
    slot_totals = slots.withColumns(
        {
            name: F.sum(name).over(Window.partitionBy("host", "slot"))
            for name in _SLOT_COUNT_COLUMNS
        }
    )
    return shards.cogroup(slot_totals.groupBy("host", "shard")).applyInArrow(
        extract_shard, _OUTPUT_SCHEMA
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase host name, or an empty string for a null URL."""
    return F.lower(
        F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), _HOST_PATTERN, 1)
    )


def extract_host_texts(
    pages: Sequence[list[Block]], min_tokens: int = MIN_TOKENS
) -> list[tuple[str, int, int]]:
    """Return the text of each page of one host, with counts of the blocks removed as repeats and by markup rules."""
    site = _Site([_lines(page) for page in pages], [True] * len(pages))
    return site.texts(site.slots(site.own_counts(min_tokens), min_tokens))


def _lines(page: list[Block]) -> list[tuple]:
    """Return each block as a tuple of its fields, with the words joined into a line."""
    return [(" ".join(words), *other_fields) for words, *other_fields in page]


def _page_dedup_key(page: list[tuple]) -> str:
    """Build the key that identifies duplicate pages from the slot and text of each block."""
    return "\n".join(f"{slot} {line}" for line, _, slot, *_ in page)


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse pages into blocks and route each page by content hash to the one shard that counts it.

    To avoid skew, later duplicates within a task stay in their initial shards and do not add to the counts.
    """
    seen = set()
    for batch in split_batches_by_size(batches, "html"):
        columns = batch.select(["host", "html", "shards", "shard"]).to_pydict()
        shard_ids, is_counted, blocks = [], [], []
        for host, html, num_shards, initial_shard in zip(*columns.values()):
            page = _lines(parse_html_blocks(html.decode(errors="replace")))
            digest = xxh3_128_intdigest(f"{host} {_page_dedup_key(page)}".encode())
            shard_ids.append(initial_shard if digest in seen else digest % num_shards)
            is_counted.append(shard_ids[-1] == digest % num_shards)
            blocks.append(tallies.compress(pickle.dumps(page)))
            seen.add(digest)
        passthrough = {
            name: batch[name]
            for name in ("page_id", "url", "host", "host_bytes", "shards")
        }
        yield pa.RecordBatch.from_pydict(
            {
                **passthrough,
                "shard": shard_ids,
                "is_counted": is_counted,
                "blocks": blocks,
            }
        )


def _get_host_shard(shard: pa.Table, bucket_bytes: int) -> tallies.HostShard | None:
    """Return the ``HostShard`` describing this shard, or ``None`` if its host has only one shard."""
    host, shard_id, num_shards, host_bytes = (
        shard[name][0].as_py() for name in ("host", "shard", "shards", "host_bytes")
    )
    return (
        tallies.HostShard(host, shard_id, host_bytes, host_bytes // bucket_bytes + 1)
        if num_shards > 1
        else None
    )


def _build_site(shard: pa.Table) -> "_Site":
    serialized = shard["blocks"].to_pylist()
    pages = {
        blocks: pickle.loads(tallies.decompress(blocks)) for blocks in set(serialized)
    }
    return _Site(
        [pages[blocks] for blocks in serialized], shard["is_counted"].to_pylist()
    )


class _Site:
    """Deduplicated pages from one host, stored as per-block arrays that do not depend on input order."""

    def __init__(self, pages: list[list[tuple]], is_counted: list[bool]):
        self._identities = [_page_dedup_key(page) for page in pages]
        distinct = {
            dedup_key: rest
            for dedup_key, *rest in sorted(zip(self._identities, pages, is_counted))
            if dedup_key
        }
        blocks = [block for page, _ in distinct.values() for block in page]
        self._distinct = list(distinct)
        self._is_counted = np.array([counted for _, counted in distinct.values()], bool)
        self._page_bounds = sizes_to_offsets(
            [len(page) for page, _ in distinct.values()]
        )
        self._page = np.repeat(np.arange(len(distinct)), np.diff(self._page_bounds))
        self._lines, self._tags, slots, *flags = list(zip(*blocks)) or [()] * len(
            Block._fields
        )
        self._words = np.array([line.count(" ") + 1 for line in self._lines], np.int64)
        self._slots, self._slot = np.unique(
            np.array(slots, np.int64), return_inverse=True
        )
        self._is_link, in_article, self._in_furniture = np.array(flags, bool)
        self._in_article = in_article & ~self._in_furniture
        self._starts = sizes_to_offsets(self._words + 4)
        self._stream_sizes = np.diff(self._starts[self._page_bounds])

    def hashes(self, min_tokens: int) -> np.ndarray:
        """Return the hash of every substring of length ``min_tokens``."""
        return self._hashes(self._tokens(), min_tokens)[1]

    def substrings(self, min_tokens: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each distinct substring of length ``min_tokens`` and how many counted pages contain it."""
        if not self._lines:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        tokens = self._tokens()
        substring_ids, counts = substring_counts(
            tokens.indices.to_numpy(), self._stream_sizes, min_tokens, self._is_counted
        )
        starts, hashes = self._hashes(tokens, min_tokens)
        hash_index = np.full(len(counts), -1)
        hash_index[substring_ids[starts]] = np.arange(len(starts))
        return hashes[hash_index[hash_index >= 0]], counts[hash_index >= 0]

    def own_counts(self, min_tokens: int) -> np.ndarray:
        """For each token, count the pages in this shard that contain the substring starting there."""
        if not self._lines:
            return np.empty(0, np.int64)
        tokens = self._tokens().indices.to_numpy()
        substring_ids, counts = substring_counts(
            tokens, self._stream_sizes, min_tokens, self._is_counted
        )
        return counts[substring_ids]

    def host_counts(
        self, host_shard: tallies.HostShard, repeats: pa.Table, min_tokens: int
    ) -> np.ndarray:
        """Compute ``own_counts`` over all pages of the host, using the ``substrings`` counts summed across shards."""
        starts, hashes = self._hashes(self._tokens(), min_tokens)
        page_counts = np.ones(self._starts[-1], np.int64)
        page_counts[starts] = host_shard.look_up(hashes, repeats)
        return page_counts

    def slots(self, page_counts: np.ndarray, min_tokens: int) -> pa.Table:
        """Return counts to sum across shards: one row of page totals, and one per slot with its blocks' ``reach``.

        A block's reach is the largest number of pages on which enough of its words repeat for it to count as covered.
        """
        support = max_covering_counts(page_counts, min_tokens)[
            concat_ranges(self._starts[:-1] + 2, self._words)
        ]
        block_ids = np.repeat(np.arange(len(self._words)), self._words)
        covered = np.bincount(block_ids[support > 1], minlength=len(self._words))
        stride = support.max(initial=0) + 1
        min_covered_words = np.ceil(_COVERED_SHARE * self._words).astype(np.int64)
        reach = (
            np.sort(block_ids * stride + support)[
                np.cumsum(self._words) - min_covered_words
            ]
            % stride
        )
        # A block's first and last substrings include its slot marker, so only pages with that slot can repeat them.
        in_slot = (
            np.maximum(
                page_counts[self._starts[:-1]],
                page_counts.take(self._starts[1:] - min_tokens, mode="wrap"),
            )
            > 1
        )

        is_first = np.zeros(len(self._words), bool)
        is_first[
            np.unique(self._slot * len(self._distinct) + self._page, return_index=True)[
                1
            ]
        ] = True
        columns = {"slot": np.append(_WHOLE_PAGE_SLOT, self._slots)}
        counts = (
            is_first,
            self._words,
            self._words * self._is_link,
            covered,
            covered * in_slot,
        )
        for name, values in zip(_SLOT_COUNT_COLUMNS, counts):
            sums = np.bincount(
                self._slot, values * self._is_counted[self._page]
            ).astype(np.int64)
            columns[name] = np.append(
                self._is_counted.sum() if name == "pages" else sums.sum(), sums
            )
        columns["reach"] = list_array(
            reach[self._slot.argsort(kind="stable")],
            np.append(0, np.bincount(self._slot)),
        )
        return pa.table(columns)

    def texts(self, slots: pa.Table) -> list[tuple[str, int, int]]:
        """Return each page's text and removed-block counts, given ``slots`` rows with counts summed over the host."""
        results = {"": ("", 0, 0)}
        if self._lines:
            slots = slots.sort_by("slot")
            host_stats = {name: slots[name][0].as_py() for name in _SLOT_COUNT_COLUMNS}
            slot_stats = {
                name: slots[name].to_numpy()[1:][self._slot]
                for name in _SLOT_COUNT_COLUMNS
            }
            reach = np.empty(len(self._words), np.int64)
            reach[self._slot.argsort(kind="stable")] = pc.list_flatten(
                slots["reach"]
            ).to_numpy()
            is_marked = self._marked(slot_stats)
            is_template = self._template(host_stats, slot_stats, reach, is_marked)
            for dedup_key, start, end in zip(
                self._distinct, self._page_bounds, self._page_bounds[1:]
            ):
                repeated, marked = is_template[start:end], is_marked[start:end]
                text = "\n".join(
                    line
                    for line, is_removed in zip(
                        self._lines[start:end], repeated | marked
                    )
                    if not is_removed
                )
                results[dedup_key] = (
                    text,
                    int(repeated.sum()),
                    int((marked & ~repeated).sum()),
                )
        return [results[dedup_key] for dedup_key in self._identities]

    def _template(
        self,
        host_stats: Mapping[str, int],
        slot_stats: Mapping[str, np.ndarray],
        reach: np.ndarray,
        is_marked: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the blocks classified as template by their repetition across pages."""
        in_body = self._in_body(host_stats, slot_stats, is_marked)
        # The tables and boxes of a copied article repeat along with it, but no more often than its body does.
        body_reach = self._body_reach(reach, in_body)
        repeats_with_body = ~in_body & (body_reach > 1) & (reach <= body_reach)
        # An article reprinted from another layout has no unique words, so its headline can be mistaken for the body.
        repeats_elsewhere = (
            ~in_body
            & ~is_marked
            & (slot_stats["covered_in_slot"] < slot_stats["covered"] / 2)
        )
        is_reprint = repeats_elsewhere & (
            self._per_page(self._words * repeats_elsewhere)
            > self._per_page(self._words * in_body)
        )
        in_layout = (
            (slot_stats["pages"] >= _SLOT_PAGES) & ~repeats_with_body & ~is_reprint
        )

        in_common_slot = slot_stats["pages"] >= _SLOT_PAGE_SHARE * host_stats["pages"]
        covered = np.where(
            in_common_slot, slot_stats["covered"], slot_stats["covered_in_slot"]
        )
        in_template_slot = (in_layout | in_common_slot) & (
            covered / slot_stats["words"] >= _COVERED_SHARE
        )
        is_frequent = reach >= np.maximum(
            _STOCK_PAGES,
            _STOCK_SHARE
            * np.where(in_layout, slot_stats["pages"], host_stats["pages"]),
        )

        # Copied and quoted articles also repeat, so a page's body is never classified as template in its entirety.
        # Inside a declared article, only frequently repeated phrases in a slot of their own count as template.
        is_copy = (
            self._per_page(self._words * (in_body & is_frequent))
            > self._per_page(self._words * in_body) / 2
        )
        non_article_mask = np.where(
            in_body, is_frequent & ~is_copy, in_template_slot | is_frequent
        )
        return np.where(
            self._in_article,
            is_frequent & in_template_slot & ~in_body & ~is_copy,
            non_article_mask,
        )

    def _marked(self, slot_stats: Mapping[str, np.ndarray]) -> np.ndarray:
        """Flag blocks excluded by markup: declared boilerplate, link lists, and anything outside a declared article."""
        is_aside = (self._per_page(self._in_article) > 0) | (
            slot_stats["link_words"] / slot_stats["words"] >= _MENU_SHARE
        )
        return self._in_furniture | (is_aside & ~self._in_article)

    def _tokens(self) -> pa.DictionaryArray:
        """Tokenize all blocks, wrapping each in slot and tag markers. Leading whitespace tells markers from words."""
        blocks = zip(self._slots[self._slot].tolist(), self._tags, self._lines)
        streams = pa.array(
            [
                f"\t{slot} \t<{tag} {line} \n<{tag} \n{slot}"
                for slot, tag, line in blocks
            ],
            pa.binary(),
        )
        return pc.split_pattern(streams, " ").flatten().dictionary_encode()

    def _hashes(
        self, tokens: pa.DictionaryArray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and hash of every substring of ``length`` tokens that lies within one page."""
        vocabulary = tokens.dictionary.to_numpy(zero_copy_only=False)
        token_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[tokens.indices.to_numpy()]
        hashes = token_hashes.copy()
        for shift in range(1, length):
            hashes ^= hashes >> 29
            hashes *= _HASH_MULTIPLIER
            hashes[:-shift] += token_hashes[shift:]
        starts = concat_ranges(
            sizes_to_offsets(self._stream_sizes)[:-1],
            np.maximum(self._stream_sizes - length + 1, 0),
        )
        return starts, hashes[starts]

    def _in_body(
        self,
        host_stats: Mapping[str, int],
        slot_stats: Mapping[str, np.ndarray],
        is_marked: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of each page's body: the blocks in its slot with the most unique words across the site.

        The top slot by per-page average also qualifies, since a small section's total cannot beat a host-wide slot's.
        """
        total = np.where(
            is_marked,
            0,
            slot_stats["words"]
            - slot_stats["covered"]
            + slot_stats["words"] / 2 / host_stats["words"],
        )
        weights = np.column_stack([total, total / slot_stats["pages"]])
        return (total > 0) & (
            weights == np.maximum.reduceat(weights, self._page_bounds[:-1])[self._page]
        ).any(axis=1)

    def _body_reach(self, reach: np.ndarray, in_body: np.ndarray) -> np.ndarray:
        """For each block, return the word-weighted median reach of its page's body, or 1 if the page has no body."""
        body_words = self._words * in_body
        order = np.lexsort((reach, self._page))
        body_sizes = np.bincount(self._page, body_words)
        median_index = np.searchsorted(
            np.cumsum(body_words[order]), np.cumsum(body_sizes) - body_sizes / 2
        )
        return np.where(body_sizes > 0, reach[order][median_index], 1)[self._page]

    def _per_page(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._page, values)[self._page]
