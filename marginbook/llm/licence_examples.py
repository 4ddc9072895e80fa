"""Training examples for the licence classifier, generated from templates and sentence patterns."""

import random
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import cycle, islice
from typing import NamedTuple

from marginbook.llm.licence_texts import NAME, Template

UNKNOWN = "unknown"

_VARIANTS_PER_PASSAGE = 20
_NAMES_PER_PATTERN = 3
_MIN_EXCERPT_LENGTH = 12

# Sentence patterns that grant the named licence.
_GRANTS = (
    "Released under the {} License.",
    "Licensed under {}.",
    "License: {}",
    "{} licensed.",
    "This project is licensed under the terms of the {} license.",
    "SPDX-License-Identifier: {}",
    "The {} License",
    "{} License",
    "Licensed under the {} License.",
    "This work is licensed under a {} License.",
    "Distributed under the {} license. See LICENSE for more information.",
    "Use of this source code is governed by a {} license that can be found in the LICENSE file.",
    "Content is available under {} unless otherwise noted.",
    "Licence: {}",
    "The data are made available under the {} licence.",
    "This article is published under a {} licence, which permits use and sharing.",
    "You may use, copy and modify it under the terms of the {}.",
    "The software is provided under the {} license.",
    "It is open source and {} licensed.",
    "The library is distributed under {}.",
    "These files are covered by the {} license.",
    "Except where otherwise stated, this site is subject to the {} licence.",
    "Image by the author, shared under {}.",
    "The source code is licensed under the {}.",
    "All files in this repository are released under {}.",
    "Documentation is available under the {} license.",
    "This package is distributed under the terms of the {} license.",
    "The dataset is licensed under {}.",
    "We make the model available under {}.",
    "This software is released under the terms of the {} licence.",
    "It can be redistributed under the {} license.",
    "The text is licensed under a {} license, and may be reused.",
)

# Sentence patterns that negate or only mention the named licence.
_NON_GRANTS = (
    "This work is not licensed under the {} License.",
    "It was never released under {}.",
    "The code is no longer available under the {} license.",
    "These files aren't distributed under the {} licence.",
    "The logo is not available under the terms of the {} license.",
    "The {} license does not apply to the images.",
    "Trademarks are not covered by the {} license.",
    "The tool is not {} licensed.",
    "This is not released under {}.",
    "Is the {} license compatible with our policy?",
    "The terms are compatible with the {} license.",
    "What is the difference between the {} license and the others?",
    "Critics argue that the {} license is too complicated.",
    "Unlike the {} License, it says nothing about patents.",
    "She gave a talk about the history of the {} license.",
    "Should I choose the {} license?",
    "Can we sell software that is under the {} license?",
    "Why {}?",
    "The {} license is popular among hobbyists.",
    "... the {} license, ...",
    "... a {} licence, ...",
    "... {}, ...",
    "... of the {} License.",
    "... the {} licence.",
    "... {} license ...",
    "... and {}.",
    "None of it is licensed under {}.",
)

# Licences without a template, which must be classified as unknown.
_OTHER_NAMES = (
    *(
        "Artistic",
        "Artistic-2.0",
        "Eclipse Public License 2.0",
        "EPL-1.0",
        "EUPL v1.2",
        "CDDL",
    ),
    *(
        "Boost Software License, Version 1.0",
        "Python Software Foundation",
        "zlib",
        "ODbL",
    ),
    *(
        "SIL Open Font",
        "Open Government",
        "LaTeX Project Public License",
        "custom",
        "same",
    ),
)

# Synthetic sentences that share words with notices, and boilerplate common to unrelated licences.
_HARD_NEGATIVES = (
    "She passed her test and was granted a driving license under the new rules.",
    "The restaurant is licensed to sell alcohol to any person over eighteen.",
    "Researchers at MIT released a new version of the study.",
    "The Apache helicopter flew under the radar.",
    "The museum is open to the general public, free of charge.",
    "All seats are reserved, and all passengers know their rights.",
    "The House of Commons debated the creative industries.",
    "A herd of gnu rested under the trees.",
    "The software was updated to version 2.0 and then to version 3.",
    "This work is published by the foundation under the terms of its charter.",
    "Mozilla released a new browser for BSD and other systems.",
    "Reply by Monday and CC the author on this file.",
    "The details of the case are not yet in the public eye.",
    "You may not use this door except in an emergency.",
    "Copyright (c) 2019 The Example Authors.",
    'The software is provided "as is", without warranty of any kind, express or implied, including '
    "but not limited to the warranties of merchantability and fitness for a particular purpose.",
    "The name of the copyright holder may not be used to endorse or promote products derived from "
    "this software without specific prior written permission.",
)

# If every word in a paragraph is out of vocabulary, the classifier only sees how it ends.
_OUT_OF_VOCABULARY_TEXTS = 100 * ("", ".")

# Copyright lines that often precede a grant in the same paragraph.
_PREAMBLES = (
    "Copyright (c) 2019 The Example Authors.",
    "© Example Ltd. All rights reserved.",
)


class Example(NamedTuple):
    """A labelled paragraph. ``wording`` is its cross-validation group, or None if never held out."""

    family: str
    text: str
    wording: int | None = None


def get_vocabulary_texts(templates: Sequence[Template]) -> list[str]:
    """Return the example texts, without background, that define the unigram and bigram features."""
    return [example.text for example in generate_examples(templates, [])]


def generate_examples(
    templates: Sequence[Template], background: Sequence[str]
) -> list[Example]:
    """Generate augmented passages, filled sentence patterns, and unknown ``background`` examples.

    Published terms are quoted verbatim, so only pattern and background examples are held out.
    """
    rng = random.Random(1)
    context_texts = background or [""]

    def add_context(example: Example) -> Example:
        prefix, suffix = (
            rng.choice(context_texts) if rng.random() < 0.15 else "" for _ in range(2)
        )
        return example._replace(text=f"{prefix} {example.text} {suffix}".strip())

    return [
        *map(add_context, _generate_template_examples(templates)),
        *(Example(UNKNOWN, text, index) for index, text in enumerate(background)),
        *(
            Example(UNKNOWN, text, index)
            for index, text in enumerate(_OUT_OF_VOCABULARY_TEXTS)
        ),
    ]


def _generate_template_examples(templates: Sequence[Template]) -> Iterator[Example]:
    rng = random.Random(0)
    names_by_family = defaultdict(list, {UNKNOWN: list(_OTHER_NAMES)})
    passages = [(UNKNOWN, text) for text in _HARD_NEGATIVES]
    for family, _, text, kind in templates:
        if kind == NAME:
            names_by_family[family].append(text)
        else:
            passages.append((family, text))

    def make_example(family: str, text: str, group_id: int | None = None) -> Example:
        if family != UNKNOWN and rng.random() < 0.2:
            text = f"{rng.choice(_PREAMBLES)} {text}"
        return Example(family, text, group_id)

    for family, text in passages:
        yield Example(family, text)
        yield from (
            make_example(family, _augment_passage(text, rng))
            for _ in range(_VARIANTS_PER_PASSAGE)
        )
    for family, names in names_by_family.items():
        name_cycle = cycle(rng.sample(names, len(names)))
        for patterns, label in ((_GRANTS, family), (_NON_GRANTS, UNKNOWN)):
            for index, pattern in enumerate(patterns):
                for name in islice(name_cycle, _NAMES_PER_PATTERN):
                    yield make_example(label, _fill_pattern(pattern, name), index)


def _augment_passage(text: str, rng: random.Random) -> str:
    """Return the passage or a random excerpt, dropping one word if it has more than four."""
    words = text.split()
    length = rng.choice([min(len(words), _MIN_EXCERPT_LENGTH), len(words)])
    start = min(max(rng.randrange(len(words)) - length // 2, 0), len(words) - length)
    words = words[start : start + length]
    if len(words) > 4:
        del words[rng.randrange(len(words))]
    return " ".join(words)


def _fill_pattern(pattern: str, name: str) -> str:
    """Insert a licence name into a sentence pattern without repeating the word "license"."""
    if "License" in name.replace(",", " ").split():
        pattern = re.sub(r"(?i)(?<=}) licen[cs]e\b", "", pattern)
    return pattern.format(name)
