"""Filter for web pages by their URLs: listed places first, then a weighted vocabulary.

A list allows or blocks hosts with their subdomains, and paths on them. URLs that no entry
fits are judged by an Aho-Corasick search for terms between word boundaries: one strict term rejects
a URL, and so do several different soft terms.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms that reject a URL alone.
STRICT = ("porn", "porno", "xxx", "hentai", "escort", "escorts", "milf", "camgirls", "casino", "phishing", "malware", "warez", "keygen", "spam")
#: Terms of which several different ones reject a URL.
SOFT = ("adult", "sex", "sexy", "nude", "dating", "bet", "betting", "poker", "slots", "bonus", "jackpot", "loan", "loans", "payday", "viagra", "pills",
        "crack", "torrent", "free", "download", "cheap", "click", "win", "winner", "prize")
SOFT_HITS = 2
VOCABULARY = {**dict.fromkeys(SOFT, 1), **dict.fromkeys(STRICT, SOFT_HITS)}

#: Places with their verdicts; a place is a host and the start of a path.
PLACES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without `://`."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def place_of(host: Column, path: Column, places: Mapping[str, str]) -> Column:
    """The longest of the places that the host, or a domain above it, and the path fit; else null."""
    fits = []
    for place in sorted(places, key=len, reverse=True):
        domain, slash, start = place.partition("/")
        fits.append(F.when(F.concat(F.lit("."), host).endswith(f".{domain}") & path.startswith(slash + start), place))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def weight_of(url: str, terms: ahocorasick.Automaton) -> int:
    """Sum of the weights of the different terms that stand between characters other than letters and digits."""
    found = {}
    for last, (term, weight) in terms.iter(url):
        first = last - len(term) + 1
        if not (first and url[first - 1].isalnum()) and not url[last + 1: last + 2].isalnum():
            found[term] = weight
    return sum(found.values())


def judge_urls(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", places: Mapping[str, str] = PLACES,
               vocabulary: Mapping[str, int] = VOCABULARY, limit: int = SOFT_HITS) -> DataFrame:
    """One row per page: its id, `host`, `path`, `rule` (the place that decided, else null), `weight` of its terms and `verdict`.

    Without a rule, a URL is blocked if its terms weigh `limit` or more. A null URL and one without `://`
    have an empty host and path, fit no place, and a null one is allowed. Rows repeated are judged each, other columns are
    ignored, and an empty table gives an empty result.
    """

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = ahocorasick.Automaton()
        for term, weight in vocabulary.items():
            terms.add_word(term, (term, weight))
        terms.make_automaton()
        for batch in batches:
            weights = [weight_of((url or "").lower(), terms) for url in batch.column("url").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(weights, pa.int32())], [*batch.schema.names[:-1], "weight"])

    host, path = host_and_path(F.col("url"))
    pages = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url")).withColumns({"host": host, "path": path})
    pages = pages.select("id", "host", "path", place_of(F.col("host"), F.col("path"), places).alias("rule"), "url")
    kind = pages.schema["id"].dataType.simpleString()
    weighed = pages.mapInArrow(weigh, f"id {kind}, host string, path string, rule string, weight int")
    listed = F.coalesce(*[F.when(F.col("rule") == place, verdict) for place, verdict in places.items()], F.lit(None).cast("string"))
    verdict = F.coalesce(listed, F.when(F.col("weight") >= limit, "block").otherwise("allow"))
    return weighed.select(F.col("id").alias(id_column), "host", "path", "rule", "weight", verdict.alias("verdict"))
