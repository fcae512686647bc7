"""A grammar for toxic clauses, composed of five small transducers over word classes.

Each accepting path selects one insult or threat as the clause head and weights it according to
whether it has a target, is negated, or appears in reported speech.
"""

from collections.abc import Iterator
from functools import reduce

from vanehouse.llm.transducers import Arc, Transducer

WORD = "word"
INSULT = "insult"
VIOLENCE = "violence"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
UNQUOTE = "unquote"
PAUSE = "pause"
ABUSE, THREAT = HEADS = ("abuse", "threat")
SYMBOLS = (
    WORD,
    INSULT,
    VIOLENCE,
    INTENT,
    TARGET,
    NEGATION,
    REPORT,
    QUOTE,
    UNQUOTE,
    PAUSE,
)

# Seed words for each class in English, German, French and Spanish. Training extends the insults.
VOCABULARY = {
    INSULT: """asshole bastard bitch coward cretin disgusting dumbass idiot idiots imbecile jerk
        loser losers moron morons pathetic scum scumbag stupid worthless
        abschaum arschloch dummkopf trottel versager abruti connard crétin imbécile salaud
        cabrón estúpido gilipollas idiota imbécil""",
    VIOLENCE: """hurt kill murder punch shoot stab strangle erschießen töte töten umbringen
        frapper tue tuer tuerai apuñalar matar mataré mato""",
    INTENT: "gonna going ll shall will werde werden allons vais vamos voy",
    TARGET: """you your yourself yourselves dich dir du euch te toi tu vous eres tú usted
        ustedes""",
    NEGATION: "cannot neither never no nobody nor not kein keine nicht nie jamais ne pas nunca",
    REPORT: """called claimed quoted said says shouted wrote nannte sagte schrieb disait dit écrit
        dijo escribió llamó""",
}

# Multipliers for the head's weight in each context, and the scope of each cue in tokens.
UNTARGETED_WEIGHTS = {ABUSE: 0.55, THREAT: 0.0}
UNANNOUNCED, NEGATED, REPORTED = 0.6, 0.15, 0.25
INTENT_REACH = 3
TARGET_REACH = 4
NEGATION_REACH = 5


def build_toxic_clause_transducer() -> Transducer:
    """Build the full grammar, which accepts a clause by rewriting one word to one of ``HEADS``."""
    alphabet = (*SYMBOLS, *HEADS)
    stages = [
        Transducer.explore(SYMBOLS, False, _insult_arcs),
        Transducer.explore(
            alphabet, 0, _threat_arcs, final=lambda reach: reach is None
        ),
        Transducer.explore(
            alphabet,
            (None, 0),
            _target_arcs,
            final=lambda state: UNTARGETED_WEIGHTS.get(state[0], 1.0),
        ),
        Transducer.explore(alphabet, 0, _negation_arcs),
        Transducer.explore(alphabet, None, _reported_speech_arcs),
    ]
    return reduce(Transducer.compose, stages)


def _insult_arcs(chosen: bool, symbol: str) -> Iterator[Arc]:
    """Optionally mark one insult as the head."""
    yield symbol, 1.0, chosen
    if symbol == INSULT and not chosen:
        yield ABUSE, 1.0, True


def _threat_arcs(reach: int | None, symbol: str) -> Iterator[Arc]:
    """Optionally mark a violent verb as the one required head. ``reach`` is None after a head."""
    if reach is None:
        if symbol not in HEADS:
            yield symbol, 1.0, None
    elif symbol in HEADS:
        yield symbol, 1.0, None
    else:
        yield symbol, 1.0, INTENT_REACH if symbol == INTENT else max(reach - 1, 0)
        if symbol == VIOLENCE:
            yield THREAT, 1.0 if reach else UNANNOUNCED, None


def _target_arcs(state: tuple[str | None, int], symbol: str) -> Iterator[Arc]:
    """Downweight a head with no nearby target. The state tracks any head that still needs one."""
    pending_head, reach = state
    if symbol == TARGET:
        yield symbol, 1.0, (None, TARGET_REACH)
    elif symbol in HEADS and not reach:
        yield symbol, 1.0, (symbol, TARGET_REACH)
    elif pending_head and reach == 1:
        yield symbol, UNTARGETED_WEIGHTS[pending_head], (None, 0)
    else:
        yield symbol, 1.0, (pending_head, max(reach - 1, 0))


def _negation_arcs(reach: int, symbol: str) -> Iterator[Arc]:
    """Downweight a head within the scope of a negation. A pause, such as a comma, ends the scope."""
    next_state = {NEGATION: NEGATION_REACH, PAUSE: 0}.get(symbol, max(reach - 1, 0))
    yield symbol, NEGATED if reach and symbol in HEADS else 1.0, next_state


def _reported_speech_arcs(opener: str | None, symbol: str) -> Iterator[Arc]:
    """Downweight a head inside quotation marks or after a reporting verb."""
    next_state = {REPORT: REPORT, QUOTE: QUOTE, UNQUOTE: None}.get(symbol, opener)
    yield symbol, REPORTED if opener and symbol in HEADS else 1.0, next_state
