"""Licence scans by digests of canonical texts, in DataFrame functions.

A licence is the same text whatever its case, punctuation, line breaks,
copyright lines and spelling. What is left after evening these out is hashed,
and the digest joined to those of known licences. A document is looked up as a
whole, by paragraph and by line, so a notice is found in a longer text, also if
it is wrapped.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that make no difference in a licence, as pattern and replacement for lower-case words.
SPELLINGS = (
    (r"\blicence", "license"),
    (r"\bsublicense", "sub license"),
    (r"\bnon(commercial|infringement)", "non $1"),
    (r"\bmerchantib", "merchantab"),
    (r"\b(author|organ|recogn|util)is(e|ation)", "$1iz$2"),
    (r"\bcopyright(\s)(owner|holder)s?\b", "copyright$1holder"),
)


#: Former addresses of the Free Software Foundation, which older copies of its licences give.
ADDRESS = re.compile(r"51 Franklin St(?:reet)?, Fifth Floor, Boston, MA\s+02110-1301,?\s+USA")
ADDRESSES = ("59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA", "675 Mass Ave, Cambridge, MA 02139, USA")


def _evened(text: Column) -> Column:
    """A text without the differences that don't matter in a licence, still in lines."""
    even = F.lower(text)
    for version in (".0", ".1"):  # the plus sign means more than punctuation does
        even = F.replace(even, F.lit(f"{version}+"), F.lit(f"{version} or later"))
    # a line that states who holds the copyright, not one that speaks of copyright
    even = F.regexp_replace(even, r"(?m)^[ \t*#/;-]*(?:copyright[ \t]+(?:\(c\)|©|\d|<)|\(c\)|©)[^\n]*$", " ")
    even = F.regexp_replace(even, r"[\s\p{Punct}“”‘’–—&&[^\n]]+", " ")
    for pattern, spelling in SPELLINGS:
        even = F.regexp_replace(even, pattern, spelling)
    return even


def _joined(even: Column) -> Column:
    return F.array_join(F.filter(F.transform(F.split(even, "\n"), lambda line: F.trim(line)), lambda line: line != ""), " ")


def canonical(text: Column) -> Column:
    """A text without the differences that don't matter in a licence."""
    return _joined(_evened(text))


def _copies(text: str) -> list[str]:
    """A licence as it is found: with either kind of link, any address of its publisher, and with or without the appendix."""
    texts = [text, *(ADDRESS.sub(address, text) for address in ADDRESSES)]
    texts += [text.replace("https://", "http://") for text in texts] + [text.replace("http://", "https://") for text in texts]
    end = "END OF TERMS AND CONDITIONS"
    return list(dict.fromkeys([*texts, *(part for text in texts if end in text for part in (text.split(end)[0], text.split(end)[0] + end))]))


def known_licenses(spark: SparkSession, more: Iterable[tuple[str, str]] = ()) -> DataFrame:
    """``license`` and ``digest`` of the licences and notices that come with the library, and of ``more`` (name, text)."""
    folder = Path(__file__).parent / "known_licenses"
    # what follows a tilde tells texts of the same licence apart
    files = [(path.stem.partition("~")[0], path.read_text("utf-8")) for path in sorted(folder.glob("*.txt")) if path.stem != "notices"]
    texts = [(name, copy) for name, text in files for copy in _copies(text)]
    notices = [tuple(line.split(": ", 1)) for line in (folder / "notices.txt").read_text("utf-8").splitlines()]
    tags = [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in [*files, *notices]})]
    listed = spark.createDataFrame([*texts, *notices, *tags, *more], "license string, text string")
    return listed.groupBy(F.sha2(canonical(F.col("text")), 256).alias("digest")).agg(F.min("license").alias("license"))


def scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, digest, license, notices``.

    ``digest`` is that of the whole canonical text, ``license`` the known
    licence with this digest or null, and ``notices`` the sorted licences that
    single lines or paragraphs name. A null text counts as empty; empty texts and lines match
    nothing. Rows that share an id and text are one document.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    own = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    even = own.select("doc_id", "text_key", _evened(F.col("text")).alias("text"))
    wrapped = F.filter(F.split("text", r"\n(?: *\n)+"), lambda part: F.trim(part).contains("\n"))
    parts = F.concat(F.array(_joined(F.col("text"))), F.transform(wrapped, _joined), F.transform(F.split("text", "\n"), lambda line: F.trim(line)))
    units = even.select("doc_id", "text_key", F.posexplode(parts).alias("line", "text"))
    hashed = units.select("doc_id", "text_key", "line", F.sha2("text", 256).alias("digest"))
    found = hashed.join(known, "digest", "left").where("line = 0 or license is not null")
    whole = lambda name: F.max(F.when(F.col("line") == 0, F.col(name))).alias(name)
    notices = F.array_sort(F.collect_set(F.when(F.col("line") > 0, F.col("license")))).alias("notices")
    return found.groupBy("doc_id", "text_key").agg(whole("digest"), whole("license"), notices).drop("text_key")
