"""Word lists and alphabets for detecting person names and street addresses and for generating surrogates."""

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amelia Ana Andrea Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia
        Elena Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa
        Lucia Margaret Maria María Marie Mary Monika Nancy Olivia Patricia Petra Priya Sabine Sarah Sofia Sophie
        Susan Ursula""",
    (
        "Latin",
        "male",
    ): """Ahmed Alexander Andreas Andrew Anthony Antonio Bob Carlos Charles Christopher Daniel David
        Diego François George Hans Henry Jacques James Javier Jean John José Joseph Juan Jürgen Klaus Louis Luis Mark
        Matthew Michael Miguel Mohammed Pablo Paul Pedro Peter Pierre Richard Robert Stefan Thomas William Wolfgang""",
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Пётр Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Ιωάννα Μαρία Σοφία",
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}

# Titles that precede a name: abbreviations, which may end with a period, and full words.
SHORT_TITLES = "Dr Mlle Mme Mr Mrs Ms Prof Sr Sra Srta डॉ"
LONG_TITLES = """Frau Herr Herrn Madame Miss Monsieur Señor Señora г-жа г-н
    الدكتور الدكتورة السيد السيدة श्री श्रीमती सुश्री"""

# Honorifics that follow a name in Chinese, Japanese and Korean, and common first characters of such names.
HONORIFICS = "先生 女士 小姐 教授 博士 さん 様 씨 님 선생 교수"
ONE_CHARACTER_SURNAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗郑梁谢宋唐田佐鈴山渡김이박최정강조윤장임한오서신권"

# Titles and pronouns that indicate gender.
GENDERED_TITLES = {
    "female": "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Srta г-жа الدكتورة السيدة श्रीमती सुश्री 女士 小姐",
    "male": "Herr Herrn Monsieur Mr Señor Sr г-н الدكتور السيد श्री 先生",
}
PRONOUNS = {"female": "she her elle ella", "male": "he his él"}

# Context words that usually appear next to a person's name, in English, German, French and Spanish.
GREETINGS = "Dear Hello Hi Hallo Liebe Lieber Bonjour Cher Chère Hola Querida Querido"
PERSON_VERBS = """asked died explained interviewed married met recalled replied said says thanked told writes wrote
    erklärte fragte sagte schrieb traf affirme déclare explique raconte afirmó dijo escribió explicó"""

# Words that usually precede an object or a place, and words that end an organization name.
NON_PERSON_PRECEDING_WORDS = (
    "a an in near the das dem die ein eine im les un une el las los una"
)
ORGANIZATION_WORDS = """Agency Association Bank City College Company Corp Council County Court Foundation Group Hospital Inc
    Institute Ltd Ministry Museum News Police School Times University"""

# Arabic and Hindi function words. These scripts have no letter case, so function words mark the end of a name.
FUNCTION_WORDS = (
    "أن إلى إن الذي التي على عن في مع من هو هي और का की के को ने पर में से है हैं"
)

# Particles that appear within family names.
PARTICLES = "al bin da de del della den der di dos du ibn la le ten ter van von zu"

# Prefixes that turn a given name into a place name, as in "San Diego".
PLACE_PREFIXES = "Fort Lake Mount Port Saint San Sankt Santa Santo São St"

# Words that are capitalised only because they start a sentence, in English, German, French and Spanish.
SENTENCE_OPENERS = """After An And As At But By For From He Her His How If In Is It Its Of On Or Our She So That The
    Their Then There These They This To Was We What When Where Which Who Why With You
    Aber Das Der Die Ein Eine Er Es Ich Sie Und Wir Ce Elle Et Il Les Mais Un Une El Ella Las Los Pero Una"""

# Family name suffixes that indicate gender.
GENDERED_ENDINGS = "dóttir ová ska ski ев ева ин ина ов ова ская ский ης ος ου"

# Name generation templates by script: (syllable pattern, female given name suffixes, male given name suffixes).
NAME_SHAPES = {
    "Latin": ("ba", "a ia ina elle", "o an ert us"),
    "Cyrillic": ("ба", "а ия", "ий ан ор"),
    "Greek": ("βα", "α η", "ος ας"),
    "Arabic": ("ب", "ة اء", "يد ير"),
    "Devanagari": ("का", "ा िका", "ेश ीत"),
    "Han": ("安", "芳 娜 丽 婷", "伟 强 军 磊"),
    "Hangul": ("강", "희 숙 미", "호 철 훈"),
}

# Street types by language, as written in an address. The German ones are suffixes of the street name.
STREET_WORDS = {
    "de": "allee gasse strasse straße weg",
    "en": "Avenue Boulevard Drive Lane Road Street",
    "es": "Avenida Calle Paseo",
    "fr": "avenue boulevard rue",
}

# Replacement alphabet for each character class. The first matching class is used.
ALPHABETS = (
    (r"\p{N}", "0123456789"),
    ("[aeiouy]", "aeiou"),
    ("[à-æè-ïò-öø-ü]", "áàäéèêíóöúü"),
    ("[аеёиоуыэюя]", "аеиоуя"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстш"),
    ("[αάεέηήιίοόυύωώ]", "αεηιοω"),
    (r"\p{IsGreek}", "βγδθκλμνπρτφχ"),
    (r"\p{IsArabic}", "ابتجحدرسعفقكلمنهوي"),
    (r"\p{IsHebrew}", "אבגדהוזחטילסעקרשת"),
    ("[ािीुूेैोौ]", "ािीुेो"),
    (r"\p{IsDevanagari}", "कगचजतदनपबमयरलवशसह"),
    (r"\p{IsHan}", "安白陈丁方高何江金李林刘马宁石唐王文吴夏杨叶张周"),
    (r"\p{IsHiragana}", "あいうえおかきくけこさしたなはまみやゆり"),
    (r"\p{IsKatakana}", "アイウエオカキクケコサシタナハマミヤユリ"),
    (r"\p{IsHangul}", "강김남도문민박서수영우윤은이정준지진최현"),
    (r"\p{L}", "bcdfghklmnprstvz"),
)
