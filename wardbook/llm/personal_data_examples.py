"""Synthetic labelled data for bootstrapping a PII tagger on a corpus that has no labels of its own.

All values are generated from random syllables and digits in common PII formats, mixed with hard negatives
such as versions, dates, prices and checksums.
"""

import random
from string import ascii_letters, ascii_uppercase, digits, hexdigits, punctuation

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardbook.llm.word_shapes import CUE_KEYWORDS

_SYLLABLES = "a e y ba ce di fo gu ha ke li mo nu pa re si to vu an el in or um sch ß é ñ ü ment tion".split()

# Template syntax: # is a digit, ^ an uppercase letter and ~ a hex digit. {w} is a word, {W} a capitalised word,
# {n} a number, {b} a number below 256, {k} a random key, and any other placeholder a cue keyword from that group.
# A pipe separates the labelled value from its unlabelled context: prefix|value or prefix|value|suffix.
_PII_TEMPLATES = {
    "email": (
        *(
            "{w}@{w}.{domain}",
            "{w}.{w}@{w}.{domain}",
            "{W}.{W}@{w}-{w}.{w}",
            "{w}_{w}{n}@{w}.{w}.{w}",
        ),
        *(
            "{w}.{n}@{w}#.{w}.{domain}",
            "{w}+{w}@{w}.{w}",
            "{w} at {w} dot {domain}",
            "{w} [at] {w} [dot] {domain}",
        ),
        *("{w}(at){w}.{domain}", "{w} @ {w}.{domain}"),
    ),
    "ip": (
        *("{b}.{b}.{b}.{b}", "{b}.{b}.{b}.{b}", "{host} |{b}.{b}.{b}.{b}"),
        *("~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~", "~~~~:~~~::~~~~:~~:~~~~"),
    ),
    "card": (
        *(
            "################",
            "################",
            "#### #### #### ####",
            "####-####-####-####",
        ),
        *("#### ###### #####", "{card} |###############"),
    ),
    "phone": (
        *(
            "+# (###) ###-####",
            "+## ## #### ####",
            "+## ### #######",
            "+## # ## ## ## ##",
            "+#-###-###-####",
        ),
        *(
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
            "{phone}: |#### ######",
        ),
        *("{phone} |###-####", "{phone} |##########"),
    ),
    "account": (
        "^^## #### #### #### #### ##",
        "{account} |^^" + "#" * 20,
        "{account}: |##########",
    ),
    "identity": (
        "###-##-####",
        "{identity}: |###-##-####",
        "{identity} |^########",
        "{identity} |########^",
    ),
    "secret": (
        '{secret} = "|{k}|"',
        "{secret}='|{k}|'",
        "{secret}: |{k}",
        "{w}_{secret}=|{k}",
        "{secret} |{k}",
    ),
    "name": (
        "{title}. |{W} {W}",
        "{title} |{W} {W}",
        "{title} |{W}",
        "{name}: |{W} {W}",
        "{name} |{W} ^. {W}",
    ),
    "address": (
        "{n} {W} {street}",
        "{n} {W} {W} {street}",
        "{n} {W} {street}, {W} #####",
    ),
}
_NON_PII_TEMPLATES = (
    *(
        "{harmless} #.#",
        "{harmless} #",
        "^^ ^^-^^ #.#",
        "v#.##.#",
        "#.#.#",
        "{harmless} {n}",
        "{harmless} ########",
    ),
    *(
        "20##",
        "19##-20##",
        "20##-0#-1#",
        "##/##/20##",
        "##.##.20##",
        "##:##",
        "##:##:##",
        "{n}%",
        "${n}.##",
        "{n} €",
    ),
    *(
        "#,###,###",
        "{n}",
        "{n}",
        "{n}.##",
        "({n})",
        "[{n}]",
        "{n}-{n}",
        "{n} {n} {n}",
        "{n} + {n} = {n}",
        "{n}x{n}",
    ),
    *(
        "{harmless} 978-#-###-#####-#",
        "{harmless} " + "~" * 40,
        "~" * 32,
        "https://{w}.{domain}/{w}/{n}",
        "@{w}",
    ),
    *(
        "{w}.{domain}",
        "{w}.{w}({w})",
        "{w}_{w} = {n}",
        '{w} = "{w}"',
        "{w}-{w}",
        "{W} {W}",
        "{W} {W} {W}",
        "{W}: {W}",
    ),
    *(
        "{w} at {w}",
        "{w} at {W}",
        "at ##:##",
        "{n} {W}",
        "^. {W}",
        "(c) 20## {W} {W}",
        "{w}#",
        "{w}'{w}",
    ),
    *(f"{{{group}}} {{w}}" for group in CUE_KEYWORDS),
    *("{at}", "{dot}", "{domain}"),
)


class _TemplateFiller(random.Random):
    """Renders templates, acting as a mapping that generates a new random value for each placeholder."""

    def __getitem__(self, name: str) -> str:
        if name in CUE_KEYWORDS:
            word = self.choice(CUE_KEYWORDS[name].split())
            return (
                word.capitalize()
                if name in ("title", "street") or self.random() < 0.25
                else word
            )
        if name in "wW":
            word = "".join(
                self.choices(_SYLLABLES, k=self.choice([1, 1, 2, 2, 3, 4, 5, 6, 9]))
            )
            return word if name == "w" else word.title()
        if name == "k":
            alphabet = self.choice(
                [hexdigits[:16], ascii_letters + digits, ascii_uppercase + digits]
            )
            return "".join(self.choices(alphabet, k=self.choice([12, 20, 32, 40, 64])))
        return str(self.randrange(256 if name == "b" else 10 ** self.randint(1, 4)))

    def filled(self, template: str) -> str:
        alphabets = {"#": digits, "^": ascii_uppercase, "~": hexdigits[:16]}
        return "".join(
            self.choice(alphabets.get(char, char)) for char in template
        ).format_map(self)

    def example(self) -> dict:
        """Generate one labelled line. Some mimic menus and spam with all caps, repeated words or extra punctuation."""
        text, spans = "", []
        all_caps, repetitive, noisy, pii_free = (
            self.random() < rate for rate in (0.12, 0.1, 0.2, 0.25)
        )
        for position in range(self.randint(1, 16)):
            draw, kind = self.random(), None
            if draw < 0.16 and not pii_free:
                template = self.choice(
                    _PII_TEMPLATES[kind := self.choice(list(_PII_TEMPLATES))]
                )
            elif repetitive and draw > 0.7:
                template = " ".join(
                    [self[self.choice(["w", "W", "at", "dot"])]] * self.randint(2, 6)
                )
            elif draw > 0.86:
                template = self.choice(_NON_PII_TEMPLATES)
            else:
                template = (
                    "{W}"
                    if not position or text.endswith(". ") or draw > 0.82
                    else "{w}"
                )
            parts = [
                self.filled(part)
                for part in (template if "|" in template else f"|{template}").split("|")
            ]
            prefix, value, *suffix = (
                part.upper() if all_caps else part for part in parts
            )
            if kind:
                spans.append(
                    {
                        "kind": kind,
                        "start": len(text + prefix),
                        "stop": len(text + prefix + value),
                    }
                )
            ending = self.choice(
                ["", "", "", "", "", "", "", ",", ".", self.choice(";:!?")]
            )
            if noisy:
                ending += self.choice(["", " "]) + self.choice(
                    punctuation
                ) * self.randint(1, 3)
            text += "".join([prefix, value, *suffix, ending, " "])
        return {"text": text.rstrip(), "spans": spans}


def generate_synthetic_examples(num_examples: int, seed: int = 0) -> list[dict]:
    """Generate rows of ``text`` and ``spans``, deterministically for a given ``seed``."""
    filler = _TemplateFiller(seed)
    return [filler.example() for _ in range(num_examples)]


def starter_table(spark: SparkSession, num_examples: int = 3_000) -> DataFrame:
    """Build the training table for ``personal_data.train``. Union it with any labelled rows from the corpus."""
    schema = (
        "text string, spans array<struct<kind: string, start: bigint, stop: bigint>>"
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(generate_synthetic_examples(num_examples)), schema
    )
