"""URL filtering: many wildcard rules matched at once by a bit-parallel automaton.

Every rule is a glob over the canonical URL ``.host`` + separator + ``path``.
All rules share one row of 64-bit words in which a set bit means "the rule has
matched up to here"; one shift, one mask per character and one mask for ``*``
advance every rule, for a whole Arrow batch of URLs together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.exact import folded
from meridian.llm.words import text_bytes
from meridian.session import read_table

BORDER = 0xFF  # between host and path; no UTF-8 text contains this byte

# (verdict, host and start of path): the rule covers the host, its subdomains and all paths that start so
SITE_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
              ("block", "net/es/"), ("block", "net/fr/"))
# globs over ".host/path" that block a URL which no site rule covers
JUNK_GLOBS = (".*spam*/*", ".*-pills.*/*", ".*casino*/*", ".*/*/wp-login.php*", ".*/*.exe")


@dataclass(frozen=True)
class Automaton:
    moves: np.ndarray  # 256 x words: the states that a byte may lead into
    stay: np.ndarray  # states that hold on any byte, the ``*`` of a rule
    start: np.ndarray
    final: list[int]  # bit of each rule's last state

    def match(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Which rules match each byte string, as a row of booleans per string."""
        order = np.argsort(-lengths, kind="stable")
        starts, left = starts[order], lengths[order]
        states = np.tile(self.start, (len(starts), 1))
        live = len(starts)
        for at in range(int(left[0]) if live else 0):
            live = int(np.searchsorted(-left[:live], -at, side="left"))  # strings longer than ``at``
            own = states[:live]
            shifted = own << np.uint64(1)
            shifted[:, 1:] |= own[:, :-1] >> np.uint64(63)
            states[:live] = (shifted & self.moves[data[starts[:live] + at]]) | (own & self.stay)
        found = np.empty((len(starts), len(self.final)), bool)
        for rule, bit in enumerate(self.final):
            found[order, rule] = (states[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1)
        return found


def compile_globs(globs: Sequence[bytes]) -> Automaton:
    """``*`` stands for any bytes, also none, and ``?`` for one byte; a glob covers the whole string."""
    states: list[tuple[int | None, bool]] = []  # the byte that leads into a state (None: a first state), and its ``*``
    final = []
    for glob in globs:
        states.append((None, False))
        for byte in glob:
            if byte == ord("*"):
                states[-1] = (states[-1][0], True)
            else:
                states.append((byte, False))
        final.append(len(states) - 1)
    words = -(-len(states) // 64)
    moves, stay, start = np.zeros((256, words), np.uint64), np.zeros(words, np.uint64), np.zeros(words, np.uint64)
    for bit, (byte, repeats) in enumerate(states):
        word, mask = bit // 64, np.uint64(1 << bit % 64)
        if byte is None:
            start[word] |= mask
        else:
            moves[slice(None) if byte == ord("?") else byte, word] |= mask
        if repeats:
            stay[word] |= mask
    return Automaton(moves, stay, start, final)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lowered) after the first ``://`` and the path up to a query or fragment; both empty
    where the URL is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return folded(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               site_rules: Sequence[tuple[str, str]] = SITE_RULES,
               junk_globs: Sequence[str] = JUNK_GLOBS) -> DataFrame:
    """``id_col``, ``host``, ``path``, the longest site ``rule`` that covers the URL (or null) and the ``verdict``.

    Without a site rule a URL is blocked when a junk glob matches it, else allowed; so null and unreadable
    URLs are allowed.  Ids may be null or repeat: every row is judged."""
    rules = sorted(site_rules, key=lambda rule: -len(rule[1].encode()))

    def split(text: str) -> bytes:
        host, _, path = text.encode().partition(b"/")
        return host + bytes([BORDER]) + b"/" + path

    automaton = compile_globs([b"*." + split(rule) + b"*" for _, rule in rules] + [split(glob) for glob in junk_globs])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hosts, paths = batch.columns
            (h, h_at), (p, p_at) = text_bytes(hosts), text_bytes(paths)
            urls = [b"." + h[a:b].tobytes() + bytes([BORDER]) + p[c:d].tobytes()
                    for a, b, c, d in zip(h_at[:-1], h_at[1:], p_at[:-1], p_at[1:])]
            lengths = np.array([len(u) for u in urls], dtype=np.int64)
            found = automaton.match(np.frombuffer(b"".join(urls), np.uint8), np.cumsum(lengths) - lengths, lengths)
            covered = found[:, :len(rules)]
            best = np.where(covered.any(axis=1), covered.argmax(axis=1), len(rules))
            junk = found[:, len(rules):].any(axis=1)
            names = pa.array([rule for _, rule in rules] + [None], pa.string()).take(pa.array(best))
            verdicts = [rules[b][0] if b < len(rules) else "block" if j else "allow"
                        for b, j in zip(best.tolist(), junk.tolist())]
            yield pa.RecordBatch.from_arrays([ids, hosts, paths, names, pa.array(verdicts, pa.string())],
                                             names=["id", "host", "path", "rule", "verdict"])

    host, path = host_and_path(F.col(url_col))
    kind = pages.schema[id_col].dataType.simpleString()
    return (pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
            .mapInArrow(run, f"id {kind}, host string, path string, rule string, verdict string")
            .withColumnRenamed("id", id_col))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the site rules and junk patterns let into the corpus."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
