"""Candidate names, postal addresses and national ids, with the votes of three labelers each.

A labeler looks at the form (bit 0), at a list or a check digit (bit 1), or at
the words around the candidate (bit 2).
"""

from __future__ import annotations

import re

UPPER = "A-Z\u00c0-\u00d6\u00d8-\u00de"
CAPITAL = rf"[{UPPER}][^\W\d_]++(?:[-'\u2019][{UPPER}][^\W\d_]++)?"
#: The capital comes first, as a search for a set of characters is fast.
NAME = re.compile(rf"[{UPPER}](?<!\w.)[^\W\d_]++(?:[-'\u2019][{UPPER}][^\W\d_]++)?(?:\x20(?:[A-Z]\.\x20)?(?:(?:van|von|de|del|di)\x20)?{CAPITAL}){{0,3}}")
TITLES = {"Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Herrn", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora", "Sr", "Sra", "Dear"}
INTRODUCED = (
    *(f"{t}. " for t in ("Mr", "Mrs", "Ms", "Dr", "Prof", "Sr", "Sra")),
    *("name is ", "name: ", "Name: ", "Name ist ", "heiße ", "m'appelle ", "m\u2019appelle ", "me llamo "),
    *("nombre: ", "Nombre: ", "nom: ", "Nom: ", "signed ", "signed by ", "Signed: ", "Signed by "),
)
GIVEN_NAMES = set(
    "Adam Alexander Alice Amy Ana Andrea Andreas Andrew Angela Ann Anna Anne Anthony Antoine Antonio Barbara Benjamin Bernd Brian Camille "
    "Carlos Carmen Carol Catherine Charles Charlotte Chloé Christian Christine Christopher Claire Claudia Daniel David Deborah Diego Donald "
    "Dorothy Edward Elena Elizabeth Emily Emma Eric Fernando Francisco Frank Gabriel George Hannah Hans Heinz Helen Henry Isabel Isabelle "
    "Jack Jacques James Jane Javier Jean Jennifer Jessica Joan John Jonathan Jorge Joseph José Juan Julia Julie Jürgen Karen Karl Katharina "
    "Kevin Klaus Laura Laurent Linda Lisa Louis Lucas Lucía Luis Manuel Margaret Maria Marie Mark Markus Martin Mary María Matthew Michael "
    "Michel Miguel Monika Nancy Nathalie Nicolas Olivia Pablo Patricia Patrick Paul Pedro Peter Petra Philippe Pierre Rachel Rebecca Richard "
    "Robert Ryan Sabine Samuel Sandra Sarah Sofía Sophie Stefan Stephen Steven Susan Susanne Thomas Timothy Ursula Walter William Wolfgang".split()
)
#: Capitalised words that open sentences and are no part of a name.
OPENERS = set("A An And As At But By For From He Her His I If In It My No Of On Or She So That The Then They This To We When With You "
              "Das Dem Den Der Des Die Ein Eine Er Es Ich Im Ist Mit Sie Und Von Wir Zu Au Dans Elle Et Il Je La Le Les Mais Par Pour Sur Un Une "
              "Con El En Los Las Para Pero Por Que Su Una Y".split())

LINK = r"(?:(?:de|du|des|del|la|le|les|los|las)\x20|[dl]['\u2019]){0,2}"
STREET = re.compile(
    rf"(?<![\w.])(?P<before>[0-9]{{1,5}}[A-Za-z]?,?\x20)?(?:"
    rf"(?:{CAPITAL}\x20){{1,3}}(?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Blvd|Court|Square)\b"
    rf"|[{UPPER}][^\W\d_]*(?:straße|strasse|weg|platz|allee|gasse)\b"
    rf"|(?:[Rr]ue|[Aa]venue|[Bb]oulevard|[Pp]lace|[Cc]hemin|[Cc]alle|[Aa]venida|[Pp]laza|[Pp]aseo)\x20{LINK}{CAPITAL}(?:\x20{CAPITAL}){{0,2}}"
    rf")(?P<after>,?\x20[0-9]{{1,4}}[a-z]?\b)?"
)
#: A text without any of these holds no street.
STREET_WORDS = (" Street", " Road", " Rd", " Ave", " Lane", " Drive", " Boulevard", " Blvd", " Court", " Square",
                "straße", "strasse", "weg", "platz", "allee", "gasse",
                "rue ", "Rue ", "venue ", "oulevard ", "lace ", "hemin ", "alle ", "venida ", "laza ", "aseo ")
#: Words that the most common street names begin with.
COMMON_STREETS = re.compile(
    r"\b(?:high|main|station|church|park|mill|school|victoria|queen|king|hill|green|oak|maple|cedar|elm|lake|washington"
    r"|haupt|schul|garten|bahnhof|dorf|berg|birken|linden|kirch|wald|république|gare|église|mairie|victor|liberté"
    r"|mayor|real|iglesia|constitución|españa|sol)", re.I
)
AT_HOME = re.compile(r"(?:address|adresse|anschrift|dirección|domicil\w*|\blives?\x20(?:at|in|on)|\bwohnt|\bhabite|\bvive\x20en)\W*(?:\w+\W+)?$", re.I)

NATIONAL_ID = re.compile(
    r"(?<![\w.+-])(?:(?P<us>[0-9]{3}-[0-9]{2}-[0-9]{4})|(?P<es>[XYZ][0-9]{7}-?[A-Z]|[0-9]{8}-?[A-Z])|(?P<uk>[A-Z]{2}\x20?(?:[0-9]{2}\x20?){3}[A-D])"
    r"|(?P<fr>[12]\x20?[0-9]{2}\x20?[0-9]{2}\x20?[0-9]{2}\x20?[0-9]{3}\x20?[0-9]{3}\x20?[0-9]{2})|(?P<de>[0-9]{2}\x20?[0-9]{3}\x20?[0-9]{3}\x20?[0-9]{3})"
    r"|(?P<passport>[A-Z]{1,2}[0-9]{6,8}))(?![\w-])"
)
ID_WORDS = re.compile(
    r"(?:\bssn|social\x20security|national\x20(?:id|insurance)|passport|passeport|pasaporte|\bpass-?nr|ausweis|steuer-?id|identifikationsnummer"
    r"|sécurité\x20sociale|\bdni|\bnie|\bnif)\W*(?:(?:number|no|nummer|numéro|número|is|ist|est|es)\W+){0,2}$", re.I
)


def name_votes(text: str) -> list[tuple[int, int, int]]:
    """(votes, start, end) of runs of capitalised words."""
    found = []
    for m in NAME.finditer(text):
        start, words = m.start(), m[0].split(" ")
        introduced = text.endswith(INTRODUCED, 0, start)
        while words and (words[0] in TITLES or words[0] in OPENERS):
            introduced |= words[0] in TITLES
            start += len(words.pop(0)) + 1
        if len(words) > 2 and words[0] not in GIVEN_NAMES and words[1] in GIVEN_NAMES and text[max(0, start - 2) : start].strip() in ("", ".", "!", "?"):
            # A capital that only opens the sentence, as in "Yesterday Anna Schmidt".
            start += len(words.pop(0)) + 1
        if words and (len(words) > 1 or introduced):
            formed = introduced or OPENERS.isdisjoint(words)
            found.append((formed | (words[0] in GIVEN_NAMES) << 1 | introduced << 2, start, m.end()))
    return found


def address_votes(text: str) -> list[tuple[int, int, int]]:
    """(votes, start, end) of streets, with the house number where there is one."""
    if not re.search(r" St\b", text) and not any(w in text for w in STREET_WORDS):
        return []
    found = []
    for m in STREET.finditer(text):
        numbered = bool(m["before"] or m["after"])
        at_home = AT_HOME.search(text, max(0, m.start() - 32), m.start()) is not None
        common = COMMON_STREETS.search(m[0]) is not None
        found.append((numbered | common << 1 | at_home << 2, *m.span()))
    return found


def id_holds(form: str, value: str) -> bool:
    """Whether check digits, or the ranges in use, allow this number."""
    value = re.sub(r"[\x20-]", "", value)
    if form == "us":
        return value[:3] not in ("000", "666") and value[0] != "9" and value[3:5] != "00" and value[5:] != "0000"
    if form == "es":
        return "TRWAGMYFPDXBNJZSQVHLCKE"[int(value[:-1].translate(str.maketrans("XYZ", "012"))) % 23] == value[-1]
    if form == "uk":
        return not set(value[:2]) & set("DFIQUV") and value[1] != "O" and value[:2] not in ("BG", "GB", "KN", "NK", "NT", "TN", "ZZ")
    if form == "fr":
        return 97 - int(value[:13]) % 97 == int(value[13:])
    if form == "de":
        rest = 10
        for digit in value[:10]:
            rest = ((int(digit) + rest) % 10 or 10) * 2 % 11
        return value[0] != "0" and (11 - rest) % 10 == int(value[10])
    return False


def id_votes(text: str) -> list[tuple[int, int, int]]:
    """(votes, start, end) of numbers written like national ids or passports."""
    if not re.search("[0-9]", text):
        return []
    found = []
    for m in NATIONAL_ID.finditer(text):
        named = ID_WORDS.search(text, max(0, m.start() - 48), m.start()) is not None
        # Eleven plain digits are no form of their own.
        found.append(((m.lastgroup != "de") | id_holds(m.lastgroup, m[0]) << 1 | named << 2, *m.span()))
    return found
