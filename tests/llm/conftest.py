import random

import pytest
from hypothesis import HealthCheck, settings

from copydesk.llm.pii_examples import KINDS, bootstrap_examples
from copydesk.llm.tagger import train_tagger
from copydesk.llm.tokens import Tokenizer
from tests.llm.support import generate_words

settings.register_profile(
    "repeatable",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="session")
def tagger():
    rng = random.Random(0)
    snippets = [" ".join(generate_words(rng, 30)) for _ in range(200)]
    return train_tagger(bootstrap_examples(snippets), KINDS)
