"""URL filter: host and path rules first, then a weighted vocabulary found with Aho-Corasick.

A rule names a host and the beginning of a path and holds for the host and all
its subdomains; of several that fit, the longest decides.  A URL without a rule
is judged by its words, those of a query string aside: one strict term blocks it,
and so do several different soft terms whose weights add up.  Strict terms have no
ordinary use; soft ones do, and no single one of them blocks.  A term counts only
where letters or digits border neither of its ends, so ``bet`` is not found in
``alphabet``; its other forms are listed with it and count as the same term.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from statframe.sources.tables import read_table

#: One of these in a URL blocks it.  Forms of one term stand together, with blanks between them.
STRICT_TERMS = (
    # adult
    "porn porno porns pornos pornographic", "xxx", "sexcam sexcams", "nudes", "hentai", "milf milfs", "bdsm", "softcore",
    "camgirl camgirls", "webcamsex", "striptease stripteases", "threesome threesomes", "gangbang gangbangs", "blowjob blowjobs",
    "handjob handjobs", "cumshot cumshots", "creampie creampies", "dildo dildos", "boobs boobies", "titties", "sluts", "whores",
    "fuck fucks fucked fucking", "nsfw", "upskirt upskirts",
    # gambling, drugs by post, stolen software
    "casino casinos", "viagra", "cialis", "levitra", "warez", "keygen keygens")
#: Soft terms and their weights: 2 where unwanted uses are as common as ordinary ones, else 1.
SOFT_TERMS = dict.fromkeys((
    "adult adults", "sex sexo", "sexy sexier sexiest", "nude nudity naked", "erotic erotica erotik", "escort escorts",
    "fetish fetishes", "hardcore", "onlyfans", "orgasm orgasms", "pussy pussies",
    "bet bets betting bettor bettors", "gamble gambles gambler gamblers gambling", "poker", "jackpot jackpots",
    "sportsbook sportsbooks", "bookmaker bookmakers bookie bookies",
    "bonus bonuses", "cheap cheaper cheapest", "payday", "pill pills", "ads adverts", "popup popups",
    "spam spams spammer spammers spamming", "nulled"), 2) | dict.fromkeys((
    # meeting people
    "x", "stripper strippers", "swinger swingers", "hookup hookups", "playboy", "dating", "single singles", "hot hottest",
    "girl girls", "babe babes", "webcam webcams", "lingerie", "flirt flirts flirting",
    # gambling
    "wager wagers wagering", "slot slots", "roulette", "blackjack", "baccarat", "bingo", "lottery lotteries lotto", "odds",
    "win wins winner winners winning",
    # offers and money
    "free freebie freebies", "discount discounts discounted", "coupon coupons", "promo promos", "deal deals", "prize prizes",
    "giveaway giveaways", "replica replicas", "wholesale", "loan loans", "credit credits", "debt debts", "cash", "forex",
    "crypto bitcoin bitcoins", "rich",
    # medicines
    "pharmacy pharmacies", "drug drugs", "meds", "steroid steroids", "slimming",
    # stolen software and films
    "crack cracks cracked", "serial serials", "torrent torrents", "pirate pirates pirated", "cheat cheats", "download downloads",
    # advertising
    "ad advert", "track tracks tracker trackers tracking", "banner banners", "affiliate affiliates", "click clicks", "traffic",
    "farm farms"), 1)
#: Soft terms whose weights reach this together block a URL; it takes at least two.
SOFT_LIMIT = 3

#: (verdict, host, beginning of the path)
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))

_CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: str | None) -> tuple[str, str]:
    """What follows ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowered; then up to ``?`` or ``#``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_CAPITALS), slash + path


class Vocabulary:
    """Finds strict and soft terms of a URL in one pass over it."""

    def __init__(self, strict: Iterable[str], soft: Mapping[str, int]) -> None:
        self.terms = ahocorasick.Automaton()
        for term, weight in [*soft.items(), *((term, None) for term in strict)]:
            for form in term.split():
                self.terms.add_word(form, (len(form), term, weight))
        self.terms.make_automaton()

    def count(self, url: str) -> tuple[int, int, int]:
        """Different strict and different soft terms that stand between boundaries, and the soft ones' weight."""
        if not len(self.terms):
            return 0, 0, 0
        url = url.partition("#")[0].partition("?")[0].translate(_CAPITALS)
        found = {}
        for last, (size, term, weight) in self.terms.iter(url):
            start = last - size
            if not (start >= 0 and url[start].isalnum() or last + 1 < len(url) and url[last + 1].isalnum()):
                found[term] = weight
        soft = [weight for weight in found.values() if weight is not None]
        return len(found) - len(soft), len(soft), sum(soft)


def filter_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                rules: Iterable[tuple[str, str, str]] = RULES, strict: Iterable[str] = STRICT_TERMS,
                soft: Mapping[str, int] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """Judge every URL; one row per input row, holding only the columns named here.

    Returns the id, host, path, rule (null if none fits), verdict (``allow`` or
    ``block``) and the counts of different strict and soft terms.  A null or
    malformed URL has an empty host and path, fits no rule and is judged by its
    terms; a null has none and is allowed.  Repeated rows give repeated results,
    and other columns of ``pages`` are ignored.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for verdict, host, path in sorted(rules, key=lambda r: -len(r[2])):
        by_host.setdefault(host, []).append((path, verdict))
    strict, soft = tuple(strict), dict(soft)

    def rule_of(host: str, path: str) -> tuple[str | None, str | None]:
        best, verdict, tail = None, None, host
        while tail:
            for start, says in by_host.get(tail, ()):
                if path.startswith(start):
                    if best is None or len(tail + start) > len(best):
                        best, verdict = tail + start, says
                    break
            tail = tail.partition(".")[2]
        return best, verdict

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(strict, soft)
        for batch in batches:
            rows = []
            for url in batch.column("url").to_pylist():
                host, path = host_and_path(url)
                rule, verdict = rule_of(host, path)
                hard, mild, weight = vocabulary.count(url or "")
                rows.append((host, path, rule, verdict or ("block" if hard or mild > 1 and weight >= soft_limit else "allow"),
                             hard, mild))
            columns = [list(c) for c in zip(*rows)] or [[]] * 6
            kinds = [pa.string()] * 4 + [pa.int32()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms"])

    rows = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(judge, f"id {kind}, host string, path string, rule string, verdict string, "
                                  "strict_terms int, soft_terms int").withColumnRenamed("id", id_col)


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page's URL."""
    return filter_urls(read_table(spark, data_dir, "pages"))
