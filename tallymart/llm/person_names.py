"""Finding personal names in a text, and inventing others of the same gender and script. Built-in functions only."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    flatten,
    initcap,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)


class Script(NamedTuple):
    """Space-separated lists. Names are invented from syllables of a consonant and a vowel, and an ending."""

    given_names: dict[str, str]
    consonants: str
    vowels: str
    endings: dict[str, str]


FEMALE, MALE, FAMILY, FEMALE_FAMILY = KINDS = (
    "female_name",
    "male_name",
    "family_name",
    "female_family_name",
)

# Common given names, and typical endings of names, by Unicode script.
SCRIPTS = {
    "Latin": Script(
        {
            FEMALE: "Alice Amanda Anna Barbara Camille Carmen Catherine Claudia Elizabeth Emily Emma Fatima Hannah "
            "Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucia Margaret Maria Marie Mary Monika Nancy Olivia "
            "Patricia Priya Sabine Sarah Sophie Susan",
            MALE: "Ahmed Andrew Antonio Bob Carlos Charles Daniel David Francisco George Hans Jacques James Javier "
            "John José Joseph Juan Klaus Luis Matthew Michael Miguel Mohammed Paul Peter Pierre Raj Richard Robert "
            "Stefan Steven Thomas William Wolfgang",
        },
        "b d f g k l m n p r s t v",
        "a e i o u",
        {
            FEMALE: "lia na ra ssa",
            MALE: "lio nus rd vin",
            FAMILY: "ley man son ton",
            FEMALE_FAMILY: "kova rova",
        },
    ),
    "Cyrillic": Script(
        {
            FEMALE: "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
            MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        },
        "б в г д з к л м н п р с т",
        "а е и о у",
        {
            FEMALE: "лия на ра",
            MALE: "мир рий слав",
            FAMILY: "ков лин рев",
            FEMALE_FAMILY: "кова лина рева",
        },
    ),
    "Greek": Script(
        {
            FEMALE: "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
            MALE: "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
        },
        "β γ δ κ λ μ ν π ρ τ",
        "α ε ι ο",
        {
            FEMALE: "λία νή",
            MALE: "νος της",
            FAMILY: "δάκης πουλος",
            FEMALE_FAMILY: "δάκη πούλου",
        },
    ),
}

# Forms of address, by the gender that they tell.
_FEMALE_TITLES = "Mrs|Ms|Miss|Mme|Frau|Sra"
_MALE_TITLES = "Mr|Herr|Sr"
_NEUTRAL_TITLES = "Dr|Prof"
_FEMALE_SURNAME_SUFFIX = "(?:ova|eva|ова|ева|ина|ская|ου|η)$"

_NAME_WORD = r"(?:O'|Mc|Mac)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
_TITLE = rf"(?:{_FEMALE_TITLES}|{_MALE_TITLES}|{_NEUTRAL_TITLES})\.? "


def _given_name_pattern(kind: str) -> str:
    return "|".join(
        name for script in SCRIPTS.values() for name in script.given_names[kind].split()
    )


_GIVEN_NAME = f"(?:{_given_name_pattern(FEMALE)}|{_given_name_pattern(MALE)}) "
_FULL_NAME = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})(?<!\p{{L}})"
    rf"(?:(?:{_TITLE}){{1,2}}(?:{_NAME_WORD} )?|(?:{_GIVEN_NAME}){{1,2}}){_NAME_WORD}(?!\p{{L}})"
)


def extract_name_parts(text: Column) -> Column:
    """``word`` and ``kind`` of each part of a full name, which begins with a form of address or a known given name."""

    def parts(name: Column) -> Column:
        words = split(regexp_replace(name, f"^(?:{_TITLE})+", ""), " ")

        def described(word: Column, place: Column) -> Column:
            is_last = place == size(words) - 1
            kind = (
                when(is_last & word.rlike(_FEMALE_SURNAME_SUFFIX), FEMALE_FAMILY)
                .when(is_last, FAMILY)
                .when(
                    word.rlike(f"^(?:{_given_name_pattern(FEMALE)})$")
                    | name.rlike(rf"^(?:{_FEMALE_TITLES})\b"),
                    FEMALE,
                )
                .when(
                    word.rlike(f"^(?:{_given_name_pattern(MALE)})$")
                    | name.rlike(rf"^(?:{_MALE_TITLES})\b"),
                    MALE,
                )
                .otherwise(FAMILY)
            )
            return struct(word.alias("word"), kind.alias("kind"))

        return transform(words, described)

    names = array_distinct(regexp_extract_all(text, lit(_FULL_NAME), 0))
    return array_distinct(flatten(transform(names, parts)))


def generate_surrogate_name(
    kind: str, word: Column, seed: Column, attempt: int
) -> Column:
    """At the first attempt a real given name; otherwise a coined one, which grows as attempts fail."""

    def pick(choices: str, place: int) -> Column:
        return split(lit(choices), " ")[
            pmod(F.hash(seed, lit(place)), lit(len(choices.split())))
        ]

    def in_script(script: Script) -> Column:
        if attempt == 0 and kind in script.given_names:
            return pick(script.given_names[kind], 0)
        pieces = [
            *[script.consonants, script.vowels] * (2 + attempt // 2),
            script.endings[kind],
        ]
        return initcap(
            concat(*(pick(choices, place) for place, choices in enumerate(pieces)))
        )

    fitting = (
        when(word.rlike(rf"^\p{{Is{name}}}"), in_script(script))
        for name, script in SCRIPTS.items()
    )
    return coalesce(*fitting, in_script(SCRIPTS["Latin"]))
