"""English stop word lists for patent text analysis."""

from collections.abc import Sequence

# The default: the most common English function words.
STOP_WORDS = tuple(
    "an and are as at be by for from in is of on or that the to which with".split()
)

# English function words by part of speech. Compounds and inflections are generated below.
_WORD_CLASSES = {
    "determiners": "a all another any both each either enough every few fewer least less many more "
    "most much neither no none other others own same several some such these this those",
    "pronouns": "he her hers him his i it its me mine my our ours she their theirs them they us we "
    "you your yours whose",
    "prepositions": "about above across after against along among amongst around before behind "
    "below beneath beside besides between beyond despite down during except inside into near off "
    "onto out outside over per since through throughout till toward towards under until up upon "
    "via within without",
    "conjunctions": "although because but if nor once so than though unless whereas whether while "
    "yet",
    "auxiliaries": "am been being was were did do does doing done had has have having can cannot "
    "could may might must ought shall should will would became become becomes becoming",
    "adverbs": "accordingly afterwards again almost alone already also always anyway consequently "
    "else elsewhere even ever further furthermore hence indeed instead just likewise meanwhile "
    "merely moreover mostly namely never nevertheless nonetheless not now often only otherwise "
    "perhaps quite rather respectively sometimes somewhat still then therefore thus together too "
    "very well why",
    "numbers": "one two three four five six seven eight nine ten eleven twelve twenty hundred "
    "thousand first second third fourth fifth former latter last next",
}
_COMPOUND_PARTS = (
    ("here there where", ",after,at,by,from,in,of,on,to,under,upon,with"),
    ("any every some", "body,one,thing,where"),
    ("no", "body,thing,where"),
    ("how what when where which who whom", ",ever"),
    ("her him it my one your", "self"),
    ("our them your", "selves"),
)
_COMPOUND_WORDS = [
    stem + suffix
    for stems, suffixes in _COMPOUND_PARTS
    for stem in stems.split()
    for suffix in suffixes.split(",")
]
ENGLISH_STOP_WORDS = tuple(
    sorted({*STOP_WORDS, *" ".join(_WORD_CLASSES.values()).split(), *_COMPOUND_WORDS})
)
STOP_WORD_LISTS = {"basic": STOP_WORDS, "english": ENGLISH_STOP_WORDS}


def resolve_stop_words(name_or_words: str | Sequence[str]) -> list[str]:
    """Return lowercase stop words from a `STOP_WORD_LISTS` key or an explicit word list."""
    words = (
        STOP_WORD_LISTS[name_or_words]
        if isinstance(name_or_words, str)
        else name_or_words
    )
    return [word.lower() for word in words if word]
