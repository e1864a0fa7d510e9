"""Word lists and regex patterns that define tokenization and term extraction.

A saved model is only valid with the definitions it was trained on, so any change here requires
retraining. In every pattern ``\\w`` stands for ``WORD_CHARACTER``.
"""

# A Unicode letter, number or underscore, according to the Unicode version of Spark's JVM.
WORD_CHARACTER = r"[\p{L}\p{N}_]"

# Punctuation that forms a separate token and ends a clause.
CLAUSE_MARKS = (".", ",", ";", ":", "?", "!")

# Contractions whose apostrophe is restored when it is missing.
CONTRACTED_FORMS = """
    'ol 'tis ain't amn't aren't can't could've couldn't didn't doesn't don't hadn't hasn't haven't
    he'd he'll he's how'd how'll how's i'd i'll i'm i've isn't it'd it'll it's might've mightn't
    must've mustn't needn't o'clock oughtn't shan't she'd she'll she's should've shouldn't
    somebody's someone's something's that'd that'll that's there'd there're there's they'd they'll
    they're they've wasn't we'd we'll we're we've wed've weren't what'd what'll what're what's
    what've when's where'd where's where've who'd who'll who're who's who've whod've why'd why're
    why's won't would've wouldn't y'all you'd you'll you're you've
""".split()
CONTRACTIONS = {form.replace("'", ""): form for form in CONTRACTED_FORMS}

# Matches the last Markdown link up to the last ")", capturing the preceding text and anchor text.
WEB_LINK = r"(?s)^(.*)\[(.*)\]\(https?://\w.*\.\w.*\)"

# Within a space-delimited chunk, matches the span from the first to the last ASCII letter or digit,
# and each individual clause punctuation mark or word character outside that span.
TOKEN = r"[a-z0-9](?:[^ ]*[a-z0-9])?|[.,;:?!]|\w"

# Matches a URL token. Only the first scheme is tried, which keeps matching linear-time.
WEB_ADDRESS = r"(?s)^(?:(?>.*?https?://\w).*\.\w|www.\w+.\w)"

# Matches a standalone "/s" or "\s", the conventional sarcasm marker.
SARCASM_MARKER = r"(?<!\S)[/\\]s(?![^\s.,;:?!)])"

# Prefix of a comment that quotes another: an HTML-encoded ">".
QUOTE_PREFIX = "&gt"

# Separator between the words of a bigram or trigram.
JOINER = "_"

# N-gram orders used by the classifiers, and all orders produced by the text cleaner.
MODEL_ORDERS = (1, 2)
ALL_ORDERS = (1, 2, 3)

# Sentinel n-gram order for the empty term, which the legacy rules emit for a body with no bigrams.
EMPTY_TERM = 0
