"""Generate synthetic training examples so the PII tagger can be trained without annotated data.

Fake names, secrets and ID numbers are injected into text from the corpus, both with and without
context cues. Hard negatives with the same shapes and templates are injected unlabeled, so the
tagger has to combine shape, context and repetition.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

from ledgersift.llm.pii_patterns import Span, find_pattern_spans
from ledgersift.llm.pii_tokens import NAME_PARTICLES


class RepeatedMention(Span):
    """A span that is an entity only because it repeats another entity in the same text."""


Example = tuple[str, Sequence[Span]]
# (template, placeholder value, entity kind or None if the value is not PII)
Mention = tuple[str, str, str | None]

ENTITY_KINDS = ("person", "secret", "id_number")

# Context cues for each entity kind, in English, French, German and Spanish.
_TITLES = (
    "Mr Mrs Ms Dr Prof Professor Mme Monsieur Madame Herr Frau Sr Sra Señor".split()
)
_NAME_INTRO_TEMPLATES = (
    "my name is {}|his name is {}|her name is {}|name was {}|surname: {}|je m'appelle {}"
    "|ich heiße {}|mein Name ist {}|me llamo {}"
).split("|")
_PERSON_HEADERS = "Name From To Cc Author Contact Patient Attn Signed-off-by".split()
_SALUTATION_TEMPLATES = [f"{header}: {{}}" for header in _PERSON_HEADERS] + (
    "Dear {},|Hi {},|Hello {},|signed by {}|written by {}|reviewed by {}|please contact {}"
    "|Regards, {}|Regards,\n{}|Sincerely, {}|Sincerely,\n{}|the patient {}|my colleague {}"
).split("|")
_PASSWORD_KEYWORDS = (
    "password|passwd|pwd|passphrase|mot de passe|Passwort|contraseña".split("|")
)
_API_KEY_KEYWORDS = (
    "secret|token|apikey|api_key|API key|access_key|secret_key|Bearer".split("|")
)
_ID_NUMBER_KEYWORDS = (
    "SSN|social security number|passport|passport number|passport no.|tax id|licence number"
    "|license number|account number|IBAN|passeport|Ausweisnummer|DNI"
).split("|")
_ASSIGNMENT_TEMPLATES = (
    """%s: {}|%s={}|%s = "{}"|%s = '{}'|"%s": "{}"|%s is {}|%s is "{}"|%s {}"""
).split("|")
# Weak cues that also occur with non-persons, so several are needed to identify a person.
_PERSON_HINT_TEMPLATES = (
    "{} said|{} wrote|{} replied|{} agreed|said {}|asked {}|told {}|met {}|thanked {}"
).split("|")
_NEUTRAL_TEMPLATES = ("{}", "{}'s", "({})")

# Contexts for hard negatives: non-PII values that resemble each entity kind.
_NON_PERSON_TEMPLATES = (
    "in {}|near {}|the {} river|the {} License|from {}|at {},|{} Ltd|{} is large.|and {}|of {}"
    "|Title: {}|Subject: {}|with {}|by {}|to {}|{}|Done. {}|{}'s"
).split("|")
_NON_SECRET_KEYWORDS = "commit|checksum|build|file|model|id|key|sort key|result".split(
    "|"
)
_NON_ID_KEYWORDS = (
    "order|order number|serial number|number|ISBN|part no.|invoice|id".split("|")
)
# Common words that can follow the same cues as an entity.
_ROLE_WORDS = (
    "all everyone sir madam customer customers client user users team colleague colleagues friend"
    " friends reader readers member members manager support service sales admin staff student"
    " students parents guest valued unknown anonymous world"
).split()
_COMMON_WORDS = (
    "a about after again also an and are as at be because been but by can do for from has have he"
    " here how i if in is it just my no not now of on only or our please s she so still that the"
    " then there they this to too very was we what when which who will with you your changed"
    " correct empty expired false incorrect invalid missing none null required reset stored strong"
    " true used valid weak wrong"
).split()

_SYLLABLES = [onset + vowel for onset in "bcdfghjklmnprstvwz" for vowel in "aeiouéö"]
_ALPHANUMERIC = string.ascii_letters + string.digits


def generate_synthetic_examples(
    texts: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Split the texts into ``count`` equal-length passages and inject an entity into each.

    A passage that already contains a cue is replaced with an empty one, because any real entity
    following the cue would be unlabeled.
    """
    cues = [*_TITLES, *_PASSWORD_KEYWORDS, *_API_KEY_KEYWORDS, *_ID_NUMBER_KEYWORDS]
    cues += [
        template.partition("{}")[0].strip()
        for template in _NAME_INTRO_TEMPLATES + _SALUTATION_TEMPLATES
    ]
    find_cue = re.compile(rf"(?i)\b(?:{'|'.join(map(re.escape, cues))})(?!\w)").search
    words = " ".join(texts).split(" ")
    generator = _ExampleGenerator(seed)
    examples = []
    for i in range(count):
        passage = words[len(words) * i // count : len(words) * (i + 1) // count]
        examples.append(
            generator.example([] if find_cue(" ".join(passage)) else passage)
        )
    return examples


class _ExampleGenerator(Random):
    def example(self, words: Sequence[str]) -> Example:
        """Build an example by inserting one entity and several hard negatives into ``words``."""
        parts: list[Mention] = [("{}", word, None) for word in words]
        generate_entity = self.choice(
            [self.person, self.person, self.secret, self.id_number]
        )
        negatives = *self.place(), *self.code(), *self.false_alarm(), *self.clutter()
        for mention in (*generate_entity(), *negatives):
            parts.insert(self.randint(0, len(parts)), mention)
        text, spans = "", []
        for template, value, kind in parts:
            # Adjacent names need a separator, or the boundary between them would be ambiguous.
            rendered = template.format(value)
            last_word = text[-40:-1].rpartition(" ")[2]
            at_entity_boundary = (
                kind
                and rendered.startswith(value)
                or spans
                and spans[-1].end == len(text) - 1
            )
            if (
                text
                and at_entity_boundary
                and not (last_word.islower() or rendered[:1].islower())
            ):
                text = text[:-1] + self.choice([", ", ". ", "\n"])
            if kind:
                start = len(text) + template.index("{}")
                span_cls = RepeatedMention if template in _NEUTRAL_TEMPLATES else Span
                spans.append(span_cls(kind, start, start + len(value)))
            is_injected = template != "{}" or bool(kind)
            text += rendered + self.choice([" "] * 8 + [". ", ", ", "\n"] * is_injected)
        return text, spans

    def person(self) -> Iterator[Mention]:
        """Yield mentions of a name: weakly cued, lowercase, a common word, or explicitly cued."""
        name, title = self.name(), self.choice(_TITLES) + self.choice([". ", " "])
        style = self.random()
        if style < 0.18:
            templates = self.sample(_PERSON_HINT_TEMPLATES, 3)
        elif style < 0.3:
            name = " ".join(self.word() for _ in range(self.randint(1, 2)))
            templates = [
                self.choice(_NAME_INTRO_TEMPLATES)
                + self.choice([",", ".", "\n", f" {self.everyday()}"])
            ]
        elif style < 0.35:
            name, templates = self.word(), [
                self.choice(["mr. {}", "mrs. {}", "dr. {}"])
            ]
        elif style < 0.4:
            name = self.everyday().title() + self.choice(["", f" {self.surname()}"])
            templates = [title + self.choice(_NEUTRAL_TEMPLATES[:2])]
        else:
            templates = [
                self.choice(
                    [
                        title + "{}",
                        *self.choices(
                            _NAME_INTRO_TEMPLATES + _SALUTATION_TEMPLATES, k=2
                        ),
                    ]
                )
            ]
        yield from ((self.recased(template), name, "person") for template in templates)
        if name.lower() not in _COMMON_WORDS:
            yield from self.echoes(name, "person", [name.split()[-1]])
        if not name.islower() and self.random() < 0.2:
            yield "the {}", self.choice(re.findall(r"\w+", name)).lower(), None

    def secret(self) -> Iterator[Mention]:
        cue = self.choice(_API_KEY_KEYWORDS + _PASSWORD_KEYWORDS)
        templates = _ASSIGNMENT_TEMPLATES
        value = self.scramble()
        if self.random() < 0.3:
            cue = self.choice(_PASSWORD_KEYWORDS[:1] * 3 + _PASSWORD_KEYWORDS)
            templates = _ASSIGNMENT_TEMPLATES[:-1]
            value = self.choice([str, str, str.title])(self.word())
        yield self.choice(templates) % self.recased(cue), value, "secret"
        yield from self.echoes(value, "secret")

    def id_number(self) -> Iterator[Mention]:
        template = self.choice(["%s: {}", "%s is {}", "%s {}"]) % self.recased(
            self.choice(_ID_NUMBER_KEYWORDS)
        )
        yield template, (value := self.number()), "id_number"
        yield from self.echoes(value, "id_number")

    def place(self) -> Iterator[Mention]:
        yield self.choice(
            self.choice(
                [_NON_PERSON_TEMPLATES, _NON_PERSON_TEMPLATES, _PERSON_HINT_TEMPLATES]
            )
        ), (name := self.name()), None
        yield from self.echoes(name, None, [name.split()[-1]])

    def code(self) -> Iterator[Mention]:
        keyword, value = self.choice(
            [
                (self.choice(_NON_SECRET_KEYWORDS), self.scramble()),
                (self.choice(_NON_ID_KEYWORDS), self.number()),
                (
                    self.word(),
                    self.choice(
                        [self.scramble, self.number, self.word, self.surname]
                    )(),
                ),
            ]
        )
        yield self.choice(_ASSIGNMENT_TEMPLATES) % self.recased(keyword), value, None
        yield from self.echoes(value, None)

    def false_alarm(self) -> Iterator[Mention]:
        """Yield a hard negative in which a cue is not followed by an entity."""
        salutation = self.choice(_SALUTATION_TEMPLATES)
        cue = self.choice(
            _PASSWORD_KEYWORDS * 2 + _API_KEY_KEYWORDS + _ID_NUMBER_KEYWORDS
        )
        roles = " ".join(self.sample(_ROLE_WORDS, self.randint(1, 2)))
        template, value = self.choice(
            [
                (salutation, roles.title()),
                (
                    self.choice(_PERSON_HEADERS) + " {}",
                    self.choice([str, str.upper])(self.surname()),
                ),
                (salutation, self.choice([self.word(), self.everyday()])),
                (self.choice(_NAME_INTRO_TEMPLATES), self.everyday()),
                (self.choice(_ASSIGNMENT_TEMPLATES) % cue, self.everyday()),
                (self.choice([cue, "the name", "number"]) + " {}", self.word()),
                (self.choice(_TITLES).lower() + " {}", self.word()),
                (
                    self.choice([cue, re.findall(r"\w+", salutation)[-1]]) + ". {}",
                    self.surname(),
                ),
            ]
        )
        yield self.recased(template), value, None
        yield "the {}", roles, None

    def clutter(self) -> Iterator[Mention]:
        """Yield noise: a common word, and sometimes a heading, compound, path or repeated word."""
        yield "{}", self.everyday(), None
        if self.random() < 0.4:
            words = [
                self.word()[: self.randint(1, 12)]
                for _ in range(self.choice([1, 8, 8]))
            ]
            words = self.choice([words] * 7 + [NAME_PARTICLES])
            separator = self.choice([*"   -'/._", ". ", "! "])
            apply_case = self.choice([str, str.title, str.upper])
            yield "{}", apply_case(
                separator.join(self.choices(words, k=self.choice([2, 2, 3, 10])))
            ), None

    def echoes(
        self, value: str, kind: str | None, short_forms: Sequence = ()
    ) -> Iterator[Mention]:
        """Yield repeated mentions without cues, and sometimes a short fragment as a negative."""
        for _ in range(self.choices([0, 1, 2, 4, 12], [60, 24, 10, 5, 1])[0]):
            variant = self.choice([value, *short_forms])
            cased_variant = self.choice(
                [str] * 6 + [str.upper, str.title] * bool(short_forms)
            )(variant)
            yield self.choices(_NEUTRAL_TEMPLATES, [8, 1, 1])[0], cased_variant, kind
        fragments = [
            fragment for fragment in re.findall(r"[^\W_]+", value) if len(fragment) < 3
        ]
        if fragments and self.random() < 0.5:
            yield "about {} or", self.choice(fragments), None

    def name(self) -> str:
        first, last = self.word().title(), self.surname()
        middle = [
            self.word().title(),
            self.choice(NAME_PARTICLES),
            f"{first[2].upper()}.",
        ]
        middle.append(self.choice(["van der", "de la", "von der"]))
        names = [last, f"{first} {last}", f"{first} {self.choice(middle)} {last}"]
        return self.choices(names, [3, 4, 3])[0]

    def surname(self) -> str:
        prefix = self.choice([""] * 12 + ["O'", "D’", "Mc", f"{self.word().title()}-"])
        return prefix + self.word().title()

    def scramble(self) -> str:
        alphabet = self.choice(["0123456789abcdef", "0123456789ABCDEF", _ALPHANUMERIC])
        key_parts = [
            self.drawn(alphabet, 4, 24) + self.drawn(string.digits, 1, 2)
            for _ in range(3)
        ]
        password_parts = [
            self.choice([str, str.title])(self.word()),
            self.drawn(string.digits, 1, 4),
        ]
        password_parts += [
            self.choice("!#$%&*+/?@_-") + self.drawn(_ALPHANUMERIC, 1, 4)
            for _ in range(2)
        ]
        return self.choice(
            [
                "".join(key_parts[: self.randint(1, 3)]),
                self.choice("._-/").join(key_parts[: self.randint(1, 3)]),
                f"{self.drawn(string.ascii_letters, 1, 4)}{self.choice('_-@$')}{key_parts[0]}",
                "".join(password_parts[: self.randint(2, 4)]),
            ]
        )

    def number(self) -> str:
        groups = [self.drawn(string.digits, 2, 4) for _ in range(self.randint(3, 5))]
        prefix = self.drawn(string.ascii_uppercase, 1, 2) * (self.random() < 0.4)
        number = prefix + self.choice(["", "", "-", "-", " "]).join(groups)
        return self.number() if find_pattern_spans(number) else number

    def word(self) -> str:
        return self.drawn(_SYLLABLES, 2, 4)

    def everyday(self) -> str:
        return self.choice(_COMMON_WORDS)

    def recased(self, text: str) -> str:
        return self.choice([text, text, text.lower(), text.capitalize(), text.upper()])

    def drawn(self, alphabet: Sequence[str], min_count: int, max_count: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_count, max_count)))
