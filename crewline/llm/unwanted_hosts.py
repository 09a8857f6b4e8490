"""Words in host names that tell of content nobody wants to train on.

The lists are general knowledge about the web, by trade. Short words also occur inside harmless ones
(``bets`` in ``alphabets``), so they count only as a whole word of the host, between dots and hyphens.
Stems that hardly any harmless name contains count anywhere.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession

WHOLE_WORDS = {
    "gambling": "bet bets betting bookie bookies craps keno lotto slots wager wagers",
    "adult": "adult adults babes cams dating erotic escort escorts fetish hookup hookups nude nudes sex sexy swingers xxx",
    "medicines": "meds pill pills steroid steroids weightloss",
    "money": "forex loan loans lender lenders mlm payday",
    "advertising": "ads adserver adservice advert adverts affiliate affiliates banner banners clicks popup popups "
                   "promo promos sponsored telemetry tracker trackers tracking",
    "fraud": "fake fakes giveaway phish replica replicas scam scams spam spammer spammers",
    "harmful software": "botnet crack cracked cracks keygen keygens nulled rootkit serialz spyware trojan",
    "piracy": "camrip pirate pirated torrent torrents warez",
}
ANYWHERE = {
    "gambling": "baccarat blackjack casino gambl jackpot lottery poker roulette sportsbook",
    "adult": "camgirl hentai porn sexcam webcamsex",
    "medicines": "cialis tramadol viagra xanax",
    "money": "cashadvance paydayloan quickloan",
    "advertising": "adtrack clickbait doubleclick popunder",
    "fraud": "phishing",
    "harmful software": "malware ransomware",
    "piracy": "freedownloadfull putlocker",
}
#: Words that harmless hosts are often made of.
HARMLESS = (
    "art bank bike blog book car city cloud coffee cola craft data design farm film food garden green health home hotel house "
    "kids lake law library market media mountain music nature news north ocean office paper park photo pizza press radio river "
    "road rock saint school science shop sky sport star stone studio sun tea tech toy train travel tree valley village water "
    "weather west wine wood world yoga"
)

PATHS = ("", "/", "/index.html", "/news/2024/uk-67348291", "/item?id=33445566", "/de/a/b?page=2&sort=new&ref=x", "/20240617/1843920571.html")


def names_unwanted_trade(host: Column) -> Column:
    """Whether a host in lower case holds any of the words."""
    whole, anywhere = ("|".join(" ".join(words.values()).split()) for words in (WHOLE_WORDS, ANYWHERE))
    return host.rlike(f"(^|[.-])({whole})([.-]|$)|{anywhere}")


def example_urls(spark: SparkSession) -> DataFrame:
    """Labelled urls, ``url`` and ``bad``, built by rule from the lists, to learn from beside real ones.

    Good and bad names are built alike, with and without hyphens, so that only their words tell them apart.
    Throwaway hosts, whose names are random letters and digits, are bad as well. Paths tell nothing.
    """
    harmless = HARMLESS.split()
    unwanted = " ".join([*WHOLE_WORDS.values(), *ANYWHERE.values()]).split()
    rows = []
    for bad, words in ((False, harmless), (True, unwanted)):
        for i, word in enumerate(words):
            near, other = harmless[(7 * i + 1) % len(harmless)], harmless[(11 * i + 5) % len(harmless)]
            hosts = (f"{word}.com", f"www.{word}.net", f"{word}-{near}.com", f"{other}-{word}.org", f"shop.{word}.co.uk", f"{near}.{word}-{other}.info")
            rows += [(f"https://{host}{PATHS[(i + k) % len(PATHS)]}", bad) for k, host in enumerate(hosts)]
    for i in range(len(harmless) * 6):
        # Names that no other host shares: two words run together, or random ones.
        first, second, third = (harmless[k * i % len(harmless)] for k in (1, 17, 29))
        known = (f"{first}{second}.com", f"www.{second}{first}-{third}{first}.org", f"{first}{third}{second}.co.uk", f"blog.{third}{second}.fr")
        rows.append((f"https://{known[i % len(known)]}{PATHS[i % len(PATHS)]}", False))
        name = hashlib.sha256(str(i).encode()).hexdigest()
        rows.append((f"http://{name[:14]}.{name[14:20]}.biz{PATHS[i % len(PATHS)]}", True))
    return spark.createDataFrame(rows, "url string, bad boolean")
