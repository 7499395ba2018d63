"""Example texts with entities annotated as ``«kind:value»``. All people and secrets are synthetic."""

from __future__ import annotations

import re

_ANNOTATION_PATTERN = re.compile(r"«(\w+):(.*?)»")

# Examples where the tagger's output must match the annotations exactly.
EXACT_EXAMPLES = [
    "password: «secret:hunter2!x#Zq9»",
    "Authorization: Bearer «secret:eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0In0.dBjftJeZ4-CVP_mB92»",
    "Dr. «person:O'Brien» met Dr. «person:Ludwig van Beethoven».",
    "From: «person:Alice Johnson»",
    "Author: «person:Maria Garcia»",
    "Dear Customer, your parcel is late. Customer service will call you.",
    "my name is «person:john smith»",
    "my password is «secret:correcthorse»",
    'passphrase = "«secret:staple battery horse»" is long',
    "the password is «secret:$ummer2024!», I think",
]

# Development set: varied prose used for feature selection.
VARIED_EXAMPLES = [
    "Hi «person:Priya», the build is green again. Regards,\n«person:Tom Becker»",
    "Mrs. «person:Okafor» opened the shop in Leeds. By noon «person:Okafor» had sold every loaf.",
    "The report was written by «person:Jean-Luc Moreau» and printed in Lyon.",
    "Please contact «person:Hannah McAllister» at the front desk before Friday.",
    "Prof. «person:Wei Zhang» will lecture on Fourier Analysis in Room 12.",
    "hey, my name is «person:sofia» and i just moved here from portugal",
    "To: «person:Daniel R. Fischer»\nSubject: Quarterly Budget\n\nThe numbers look fine.",
    "The patient «person:Ahmed al Farsi» was discharged. «person:Farsi» returns in May.",
    "Signed-off-by: «person:Lena Kowalski» <«email:lena@example.org»>",
    "Bonjour, je m'appelle «person:Camille Dubois» et j'habite à Nantes.",
    "Sehr geehrte Frau «person:Müller», Ihr Antrag wurde genehmigt.",
    "Hola, me llamo «person:Carlos de la Vega» y vivo en Sevilla.",
    "I asked «person:Noor» about it. «person:Noor» said no, so I thanked «person:Noor» and left.",
    "«person:Margaret Hale» walked home through the rain.",
    "We interviewed «person:Kenji Watanabe», who runs the harbour.",
    "Mr «person:Brown»'s dog is brown.",
    "export DB_PASSWORD=«secret:Tr0ub4dor&3» && ./migrate",
    '{"user": "admin", "api_key": "«secret:sk_made_up_51Hb9x2eZvKYlo2C»", "retries": 3}',
    "AWS_SECRET_ACCESS_KEY=«secret:made/Up7MDENG/bPxRfiCYNOTAREALKEY»",
    "Log in with password «secret:Blue#Heron77». If «secret:Blue#Heron77» fails, call the desk.",
    "token: «secret:bWFkZSB1cCBmb3IgYSB0ZXN0IDEyMw==»",
    "Das Passwort: «secret:geheim123» gilt bis Montag.",
    "You can get in with «secret:opensesame42» tonight.",
    "Her SSN is «id_number:000-12-3456» and her passport number is «id_number:X00000017».",
    "Pay to IBAN «id_number:XX00 1234 5678 9012 3456» by March 3.",
    "The password is incorrect. Reset your password or contact Support.",
    "A bearer bond pays whoever holds it, and a token gesture costs little.",
    "The secret is patience. The patient recovered within a week.",
    "Passport control at Heathrow opens at 0530, and order number 88213 ships today.",
    "commit 9fceb02d0ae598e95dc970b74767f19372d61af8 fixes the Windows build",
    "Dear Sir or Madam, I am writing from New York about the Apache License.",
    "Dear Shareholders, revenue grew in Europe. Acme said it expects more.",
    "Paris is large. We flew to Paris, toured Paris by bus and left Paris on Monday.",
    "Hello World, this is a test. My name is not important.",
]

# Held-out set, for evaluation only. Do not tune the tagger on failures here.
UNSEEN_EXAMPLES = [
    "Dear «person:Fatima Rahman», your appointment with Dr. «person:Novak» is on Tuesday.",
    "Cc: «person:Oscar Lindqvist»\nThe invoice from Northwind Traders is attached.",
    "The chair thanked Ms. «person:Adeyemi» and noted that «person:Adeyemi» will retire in June.",
    "This patch was reviewed by «person:Ivan Petrov» before the Linux release.",
    "her name is «person:amara diallo», and she lives next door",
    "Sincerely,\n«person:Beatrice von Arnim»\nDirector of Operations",
    "Herr «person:Schneider» wohnt seit 1998 in Hamburg.",
    "La Sra. «person:Jiménez» llegó tarde a Madrid.",
    "According to «person:Rosa Delgado», the bridge will reopen soon.",
    "Ask «person:Pavel» or «person:Mei» if the printer jams.",
    "Author: «person:K. Tanaka»\nDate: Mon Mar 3 2025",
    "mysql -u root --password=«secret:N0tReal!pw» shop",
    "client_secret: «secret:9a8b7c6d-1e2f-4a3b-8c7d-000000000000»",
    "The wifi password is «secret:sunflower88» for all guests.",
    "curl -H 'X-Api-Key: «secret:madeup0123456789abcdef»' https://example.org/v1/items",
    "Mon mot de passe : «secret:Bonjour-2020»",
    "Her PIN is «secret:4821».",
    "Tax ID: «id_number:00-1234567». Account number «id_number:00012345678».",
    "Employee badge «id_number:EMP-40417» was found in the lobby.",
    "Choose a strong password and never share your token with anyone.",
    "Hello Team, the Berlin office is closed on Friday.",
    "The Secret Garden was written in 1911 and filmed in Yorkshire.",
    "Version 2.14.1 was built from revision 4be91c07d on Ubuntu.",
    "Contact us through the Help Center, or write to Acme Corporation.",
]


def unmarked(marked: str) -> tuple[str, list[tuple[str, str]]]:
    """Return the text without annotations and a (kind, value) pair for each entity."""
    return _ANNOTATION_PATTERN.sub(r"\2", marked), _ANNOTATION_PATTERN.findall(marked)
