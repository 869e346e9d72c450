"""A weighted grammar for detecting abusive clauses, composed of five finite-state transducers.

Tokens are first mapped to roles. The insult and threat transducers mark the end of each matching
clause. The target, negation and reported-speech transducers then reweight each match by context,
so `you are a total idiot` scores higher than `idiot`, which scores higher than `you are no idiot`.
"""

from enum import IntEnum
from functools import reduce
from typing import NamedTuple

from hitmill.llm.transducers import Arc, Transducer


class Role(IntEnum):
    """A token's role in the grammar. `MATCH` is output-only and marks the end of a clause."""

    OTHER = 0
    ABUSE = 1
    INTENSIFIER = 2
    INTENT = 3
    HARM = 4
    TARGET = 5
    NEGATION = 6
    BELIEF = 7
    SPEAKER = 8
    REPORT = 9
    QUOTE = 10
    UNQUOTE = 11
    PAUSE = 12
    STOP = 13
    MATCH = 14


# English, German, French and Spanish lexicon by role. Training adds corpus-specific abusive terms.
WORDS_BY_ROLE = {
    Role.ABUSE: """asshole assholes bastard bastards bitch cretin dumbass idiot idiots imbecile jerk
        loser losers moron morons scum scumbag stupid vermin worthless
        abschaum arschloch dummkopf trottel vollidiot
        abruti connard crétin imbécile salaud
        cabrón estúpido gilipollas idiota imbécil""",
    Role.INTENSIFIER: """absolute bloody complete damn filthy fucking such total utter
        verdammter espèce maldito""",
    Role.INTENT: "deserve deserves going gonna hope ll shall should will werde vais voy",
    Role.HARM: """burn choke hang hurt kill lynch murder punch shoot stab strangle
        erschießen töten umbringen égorger tuer matar""",
    Role.TARGET: "you your yourself yourselves dich dir du euch te toi tu vous eres tú usted",
    Role.NEGATION: """cannot dont hardly neither never no nobody nor not
        kein keine nicht nie jamais pas nunca""",
    Role.BELIEF: "believe call mean say think denke glaube crois pense creo pienso",
    Role.SPEAKER: "i we ich wir je yo",
    Role.REPORT: """called claimed quoted said says shouted told wrote yelled
        nannte sagte dit traité dijo llamó""",
    Role.QUOTE: '" “ „ «',
    Role.UNQUOTE: "” »",
    Role.PAUSE: ", ; : but aber mais pero",
    Role.STOP: ". ! ?",
}
ROLES = {
    word: role for role, words in WORDS_BY_ROLE.items() for word in words.split()
} | {"\n": Role.STOP}

INTENSIFIER_WEIGHT = 1.5
VIOLENCE_WEIGHT = 0.5
THREAT_WEIGHT = 4.0
TARGETED_WEIGHT = 2.5
NEGATION_WEIGHT = 0.1
REPORTED_SPEECH_WEIGHT = 0.2

# Context window sizes: the number of subsequent tokens that a word can affect.
_INTENT_WINDOW = 5
_OBJECT_WINDOW = 3
_TARGET_WINDOW = 5
_NEGATION_WINDOW = 4
_BELIEF_WINDOW = 6

_INITIAL_STATE = ("", 0)


class _SpeechState(NamedTuple):
    """Tracks reported and quoted speech, and whether the previous token was a `SPEAKER`."""

    reported: bool = False
    quoted: bool = False
    after_speaker: bool = False


def abuse_grammar() -> Transducer:
    """Compose all five transducers. Every `STOP` resets the result to its initial state."""
    rules = (
        (False, _insult_transition),
        (_INITIAL_STATE, _threat_transition),
        (0, _target),
        (0, _negation_transition),
        (_SpeechState(), _reported_speech_transition),
    )
    return reduce(
        Transducer.compose, (Transducer.from_rule(*rule, len(Role)) for rule in rules)
    )


def _decrement_window(reach: int, symbol: int) -> int:
    """Decrement the remaining context window by one token, or return 0 at a clause boundary."""
    return 0 if symbol in (Role.PAUSE, Role.STOP) else max(reach - 1, 0)


def _insult_transition(intensified: bool, symbol: int) -> Arc:
    """Match insults of the form `(INTENSIFIER | ABUSE)? ABUSE`."""
    if symbol == Role.ABUSE:
        return Arc(True, Role.MATCH, INTENSIFIER_WEIGHT if intensified else 1.0)
    return Arc(symbol == Role.INTENSIFIER, symbol)


def _threat_transition(state: tuple[str, int], symbol: int) -> Arc:
    """Match `INTENT? .. HARM .. TARGET`, or `INTENT .. TARGET HARM` as in `je vais te tuer`."""
    phase, reach = state
    match phase, symbol:
        case ("threat", Role.TARGET) | ("object", Role.HARM):
            return Arc(_INITIAL_STATE, Role.MATCH, THREAT_WEIGHT)
        case "harm", Role.TARGET:
            return Arc(_INITIAL_STATE, Role.MATCH, VIOLENCE_WEIGHT)
        case "intent", Role.TARGET:
            return Arc(("object", reach), symbol)
        case _, Role.HARM:
            return Arc(
                ("threat" if phase == "intent" else "harm", _OBJECT_WINDOW), symbol
            )
        case _, Role.INTENT:
            return Arc(("intent", _INTENT_WINDOW), symbol)
    reach = _decrement_window(reach, symbol)
    return Arc(
        ("intent" if phase == "object" else phase, reach) if reach else _INITIAL_STATE,
        symbol,
    )


def _target(reach: int, symbol: int) -> Arc:
    """Upweight targeted matches of the form `TARGET .. MATCH`."""
    weight = TARGETED_WEIGHT if symbol == Role.MATCH and reach else 1.0
    return Arc(
        _TARGET_WINDOW if symbol == Role.TARGET else _decrement_window(reach, symbol),
        symbol,
        weight,
    )


def _negation_transition(reach: int, symbol: int) -> Arc:
    """NEGATION .. (BELIEF ..)* MATCH, as in `I do not think that you are an idiot`."""
    if symbol == Role.BELIEF and reach:
        return Arc(_BELIEF_WINDOW, symbol)
    weight = NEGATION_WEIGHT if symbol == Role.MATCH and reach else 1.0
    return Arc(
        (
            _NEGATION_WINDOW
            if symbol == Role.NEGATION
            else _decrement_window(reach, symbol)
        ),
        symbol,
        weight,
    )


def _reported_speech_transition(state: _SpeechState, symbol: int) -> Arc:
    """Downweight a `MATCH` inside quotes, or after a `REPORT` not preceded by a `SPEAKER`."""
    if symbol == Role.STOP:
        return Arc(_SpeechState(), symbol)
    weight = (
        REPORTED_SPEECH_WEIGHT
        if symbol == Role.MATCH and (state.reported or state.quoted)
        else 1.0
    )
    next_state = _SpeechState(
        reported=state.reported or (symbol == Role.REPORT and not state.after_speaker),
        quoted=symbol == Role.QUOTE or (state.quoted and symbol != Role.UNQUOTE),
        after_speaker=symbol == Role.SPEAKER,
    )
    return Arc(next_state, symbol, weight)
