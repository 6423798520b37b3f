"""Annotated training examples for the default PII tagger.

All data is synthetic. ``[kind|text]`` annotates a PII mention. Values matched by the regex patterns
need no annotation; all other text is non-PII.
"""

import re

_ANNOTATION_PATTERN = re.compile(r"\[(\w+)\|(.*?)\]")

_ANNOTATED_TEXTS = (
    "Mr. [name|Quill] rang twice. Nobody had told [name|Quill] that the Harbour Office was shut.",
    "Please ask Dr. [name|Ada Fenwick]. On Monday [name|Fenwick] sees patients in North Street.",
    "[name|Marlow] left early. The Board thanked Mrs. [name|Marlow], and [name|MARLOW] signed.",
    "Ms [name|Ines Tarrow] wrote back. The letter says that [name|Tarrow] and the Council agree.",
    "Prof. [name|Olu Bankole-Reed] spoke first. Then [name|Olu] took questions. The Hall was full.",
    "Herr [name|Brandtner] kommt am Montag. Die Akte liegt bei [name|Brandtner] im Büro.",
    "Frau [name|Özden Keller] hat den Vertrag. Die Kopie geht an [name|Keller] und das Amt.",
    "Mme [name|Éloise Varenne] est absente. Le dossier de [name|Varenne] reste à Lyon.",
    "La Sra. [name|Olmedo] llamó ayer. En Madrid nadie conoce a [name|Olmedo]. El lunes vuelve.",
    "Surname: [name|Halloran]\nCity: Leeds\nNotes: [name|Halloran] prefers letters.",
    "Firstname: [name|Priya]\nLastname: [name|NAIDOO]\nThanks, [name|Priya]. Regards, The Team",
    "Her surname is [name|Voss]. The [name|Voss] family and the [name|Lunds] met Mr [name|Lund].",
    "Hello, my name is [name|Nora Pell]. Friends say [name|Nora]. The name of the Street is new.",
    "Name: [name|Ivo Brandt]\nThe file name is notes. Name the Town. It has a name. Then go.",
    "Write to [name|Lena Marsh] at lena.marsh@example.org. [name|Marsh] answers on Fridays.",
    "[name|Paul Okafor] <paul_okafor@example.net> wrote from New Bridge. Thanks, [name|Paul]!",
    "From: [name|Mia Stroud] (mia-stroud@example.com). [name|Mia Stroud] runs the Help Desk.",
    "DR. [name|WEXLER] IS OUT TODAY. CALL THE DESK, NOT [name|WEXLER].",
    "Mr. [name|Tom Ashby] and Dr. [name|Rao] met in Paris. [name|Ashby] paid. [name|Rao] left.",
    "We saw Dr [name|Imran Sethi]. [name|Sethi] smiled, [name|Sethi] waved, and [name|Sethi] went.",
    'Set token = "[secret|9f3b7c1ad24e48b6a07c]" and send [secret|9f3b7c1ad24e48b6a07c] along.',
    "API_KEY=[secret|Zx81kQp0Lm42vbTT9wq7]\nThe log shows [secret|Zx81kQp0Lm42vbTT9wq7] too.",
    'TOKEN = "[secret|4AC91F0B7E22D8C6A3B5F4E1]" was revoked. Build 7c2e91ab04f6d3a8e5b1 passed.',
    "password: [secret|plum42tree]\nLog in with [secret|plum42tree] and change it.",
    "The password is [secret|Wren8garden]. Do not share it. Model XR200 needs no password at all.",
    "client secret = [secret|b71e0c99a4d35f28e6c1], passwd=[secret|k9x2], pwd: [secret|88412907]",
    "Authorization: Bearer [secret|eyq81Hs0aPz7Lk2Vn5Xc44Rt] was sent to Host A1 on port 8080.",
    "password=[secret|marigold] is weak, and so is Password: [secret|Lantern]. Pick a Passphrase.",
    "Account number [account|40917752] is closed. Refunds for [account|40917752] take 10 days.",
    "IBAN: [account|XX123456000012345678]. Pay 250 to [account|XX123456000012345678] by 2031.",
    "Passport no. [account|K4820193] expires soon; a scan of [account|K4820193] is on file.",
    "SSN: [account|000-12-3456]. The form lists ssn [account|000-45-6789] on page 12.",
    "Use acct [account|77310284] or account: [account|5520913847]. Order 88213094 has shipped.",
    "Call +1 (202) 555-0143 today. If [phone|0143] is busy, wait 5 minutes or come at 1400.",
    "The mobile is +44 7700 900123, or [phone|07700900123] from home. Ticket 4471902 is open.",
    "Dial +12025550177. Locally that is [phone|2025550177], since 2019.",
    "Card 4111 1111 1111 1111 was charged 120. The card ending [card|1111] is blocked.",
    "Paid with 5555555555554444; the receipt shows [card|4444] and the year 2024.",
    "The key to the Garden is lost. A token of thanks went to the Mayor. The secret is out.",
    "Key: value pairs are parsed first. Key Features. Secret Garden opens in May. Token: none.",
    "The account was opened in 2019. On account of rain, 1500 guests left. Account 3 is unused.",
    "Account Settings. Passport Control is in Terminal 2. Password Reset takes 30 ms. Then wait.",
    "Commit 3fa9c1e07b52d4468a91c0de77b2a5f1 fixed it. See RFC2616, ISO8601 and part 100482.",
    "The Quick Guide To New York And Old London. THE END IS NEAR. It Was A Long Day In June.",
    "Take the second exit to Mill Dr and turn left. The dr said rest. It took 40 ms to load.",
    "Serial 9081726354091827 and batch 5647382910 are in stock at 10.0.0.7, says info@example.com.",
    "The token expires after 3600 seconds. The key size is 2048 and the key id is short.",
)


def _parse_annotations(annotated_text: str) -> tuple[str, list[tuple[int, int, str]]]:
    text, spans = "", []
    parts = _ANNOTATION_PATTERN.split(annotated_text)
    for prefix, kind, mention in zip(parts[::3], parts[1::3], parts[2::3]):
        text += prefix + mention
        spans.append((len(text) - len(mention), len(text), kind))
    return text + parts[-1], spans


EXAMPLES = [_parse_annotations(annotated_text) for annotated_text in _ANNOTATED_TEXTS]
