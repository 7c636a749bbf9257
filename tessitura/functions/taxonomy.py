"""Map a free-text artist term to one of twelve genres.

Two tiers decide the genre of a term. Tier one tests the lower-cased,
untrimmed term against ordered keywords: the first keyword it contains picks
the genre, with no regard to word boundaries (so ``trap`` contains ``rap``).
Tier two looks the whole lower-cased term up in a dictionary of sub-genres.
A term that neither tier labels has no genre (null).

The rules are data: a ``Taxonomy`` holds them, and ``MUSIC_GENRES`` is the
preset used by the genre jobs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier one: (keyword, genre) in priority order; the first contained keyword wins.
GENRE_KEYWORDS = (
    ("blues", "Blues"),
    ("christian", "Christian"),
    ("gospel", "Christian"),
    ("country", "Country"),
    ("house", "Electronic"),
    ("trance", "Electronic"),
    ("electro", "Electronic"),
    ("punk", "Punk"),
    ("metal", "Metal"),
    ("rock", "Rock"),
    ("hip hop", "Hip-Hop/Rap"),
    ("rap", "Hip-Hop/Rap"),
    ("soul", "R&B/Soul"),
    ("jazz", "Jazz"),
    ("pop", "Pop"),
)

# Tier two: whole-term dictionary of sub-genres, consulted when no keyword matches.
TERM_GENRES = {
    "ccm": "Christian",
    "honky tonk": "Country",
    "bluegrass": "Country",
    "progressive bluegrass": "Country",
    "trip hop": "Electronic",
    "techno": "Electronic",
    "big beat": "Electronic",
    "uk garage": "Electronic",
    "jungle music": "Electronic",
    "breakbeat": "Electronic",
    "gabba": "Electronic",
    "glitch": "Electronic",
    "happy hardcore": "Electronic",
    "dubstep": "Electronic",
    "grime": "Electronic",
    "broken beat": "Electronic",
    "breakcore": "Electronic",
    "bass music": "Electronic",
    "melodic hardcore": "Electronic",
    "freestyle": "Hip-Hop/Rap",
    "hard bop": "Jazz",
    "ragtime": "Jazz",
    "grindcore": "Metal",
    "post-grunge": "Punk",
    "hardcore punk": "Punk",
    "oi": "Punk",
    "pop punk": "Punk",
    "dark wave": "Punk",
    "emo": "Punk",
    "post-hardcore": "Punk",
    "grunge": "Punk",
    "neofolk": "Punk",
    "psychobilly": "Punk",
    "doo-wop": "R&B/Soul",
    "funk": "R&B/Soul",
    "motown": "R&B/Soul",
    "quiet storm": "R&B/Soul",
    "r&b": "R&B/Soul",
    "roots reggae": "Reggae",
    "dancehall": "Reggae",
    "dub": "Reggae",
    "reggae": "Reggae",
    "ska": "Reggae",
    "new wave": "Rock",
    "power pop": "Rock",
    "neo-progressive": "Rock",
}


@dataclass(frozen=True)
class Taxonomy:
    """Ordered keyword rules plus an exact-term dictionary."""

    keywords: tuple[tuple[str, str], ...]
    dictionary: dict[str, str]

    @property
    def categories(self) -> list[str]:
        """Every category the rules can produce, sorted."""
        return sorted({g for _, g in self.keywords} | set(self.dictionary.values()))


MUSIC_GENRES = Taxonomy(GENRE_KEYWORDS, TERM_GENRES)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_keywords(term: Column | str, rules=GENRE_KEYWORDS) -> Column:
    """Tier one: the category of the first rule keyword the lower-cased term contains."""
    lowered = F.lower(_col(term))
    (k0, v0), *rest = rules
    return reduce(lambda acc, kv: acc.when(lowered.contains(kv[0]), F.lit(kv[1])),
                  rest, F.when(lowered.contains(k0), F.lit(v0)))


def lookup_terms(term: Column | str, dictionary=TERM_GENRES) -> Column:
    """Tier two: exact lookup of the whole lower-cased term; a miss gives null."""
    entries = F.create_map(*[F.lit(x) for kv in dictionary.items() for x in kv])
    return F.try_element_at(entries, F.lower(_col(term)))


def categorize(term: Column | str, taxonomy: Taxonomy = MUSIC_GENRES) -> Column:
    """Keyword rules first, then the dictionary, else null."""
    return F.coalesce(match_keywords(term, taxonomy.keywords),
                      lookup_terms(term, taxonomy.dictionary))
