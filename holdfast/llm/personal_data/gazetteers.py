"""Word lists used by the labelers. Entries are lowercase unless matching is case-sensitive."""


def _parse_word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given names and surnames of English, French, German and Spanish speakers.
GIVEN_NAMES = _parse_word_set(
    """alejandro alice amanda andreas andrew anna anthony antonio barbara bob camille carlos carmen charles
    christopher claire daniel david elizabeth emily emma francisco françois george hans helga isabel isabelle
    jacques james jane javier jean jennifer jessica john jose josé joseph juan julia jürgen karen klaus laura linda
    lisa lucía luis manuel margaret maria maría marie mary matthew michael michel miguel monika nathalie nicolas
    olivia pablo patricia paul peter petra philippe pierre richard robert sabine sarah sophie stefan steven susan
    thomas ursula william wolfgang"""
)
SURNAMES = _parse_word_set(
    """anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía gonzález
    hernandez hoffmann jackson johnson jones lefebvre leroy lopez lópez martin martinez martínez meyer miller moore
    moreau müller pérez rodriguez rodríguez sánchez schmidt schneider schulz smith taylor thompson wagner weber
    williams wilson"""
)
# Commonly capitalized words that are not person names: titles, function words, and parts of other entity names.
NAME_STOPWORDS = _parse_word_set(
    """all and apache avenue city commons company county creative das dear del der des die dr el for frau general
    herr inc la las le les license los madame monsieur mr mrs ms new north of public road saint san south states
    street that the this united university version with"""
)
STREET_WORDS = _parse_word_set(
    "avenida avenue boulevard calle court drive lane place platz road rue square strasse street"
)
MAIL_DOMAINS = _parse_word_set("com de edu es eu fr gov info io net org uk")
# Prefixes of JSON Web Tokens and of access keys for widely used services.
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "eyJ",
    "ghp_",
    "github_pat_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
# Card number prefixes of the major payment networks.
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")

_MAIL_CUES = _parse_word_set("contact correo courriel email mail mailto write")
_PHONE_CUES = _parse_word_set(
    "call cell fax handy mobile phone tel telefon teléfono téléphone"
)
_BANK_CUES = _parse_word_set(
    "account amex bank card carte compte credit cuenta iban karte konto mastercard tarjeta visa"
)
# Cue words that typically precede each kind of PII.
CUES = {
    "email": _MAIL_CUES,
    "spelled_email": _MAIL_CUES,
    "phone": _PHONE_CUES,
    "local_phone": _PHONE_CUES,
    "card": _BANK_CUES,
    "iban": _BANK_CUES,
    "account_number": _BANK_CUES | _PHONE_CUES | _parse_word_set("passport ssn"),
    "ip": _parse_word_set("client host ip login server"),
    "national_id": _parse_word_set("security social ssn taxpayer"),
    "birth_date": _parse_word_set("birth birthday born dob geboren nacido naissance"),
    "address": _parse_word_set("address adresse dirección lives resides"),
    "person": _parse_word_set(
        "dear dr frau herr madame monsieur mr mrs ms name named prof señor señora signed"
    ),
    "secret": _parse_word_set(
        "apikey auth bearer contraseña credential key passwd password passwort pwd secret token"
    ),
}
# Cue words that precede non-PII values, and units that follow a quantity.
NON_PII_CUES = _parse_word_set(
    "build checksum commit doi invoice isbn license licensed order page release sku version"
)
UNITS = _parse_word_set("bytes dollars eur euros kg km miles people times usd years")
