"""Word lists for generating synthetic names, titles and text."""

# The ten topics used as course title prefixes.
COURSE_TOPICS = (
    "Academic Writing",
    "Astronomy by Naked Eye",
    "Bookkeeping in Practice",
    "Conversational Spanish",
    "Field Botany",
    "Harmony and Counterpoint",
    "Linear Algebra",
    "Negotiation Workshop",
    "Statistics in Everyday Life",
    "Urban Sketching",
)

# Names contain only letters, so appending the id keeps every email unique.
FIRST_NAMES = """
    Adaeze Aiko Alma Amir Anders Anika Arjun Beatriz Bram Camille Carlos Chen Dalia Dario Edith Elif
    Emeka Esther Farid Fiona Gideon Greta Hana Hugo Idris Imani Ines Ivan Jonas Julia Kaito Kamala
    Karim Lars Leila Lucia Malik Marta Mateo Mei Nadia Niko Noor Olga Omar Paloma Pavel Priya Quinn
    Rafael Rosa Sami Selma Soren Tariq Tessa Tomas Uma Vera Viktor Wanda Xavier Yara Zoltan
""".split()

LAST_NAMES = """
    Abara Almeida Andersen Bakker Banerjee Barros Becker Castillo Chowdhury Costa Demir Dubois Eriksen
    Farouk Ferrari Fischer Gallagher Gomez Haddad Hansen Horvat Ibrahim Ito Jansen Jovanovic Kaplan
    Kowalski Kumar Larsen Lindqvist Lopez Mahlangu Marino Mensah Moreau Nakamura Nguyen Novak Okafor
    Olsen Ortega Park Petrov Popescu Quintero Rahman Reyes Rossi Santos Sato Schneider Silva Tanaka
    Torres Usman Varga Vasquez Virtanen Walsh Weber Xu Yilmaz Zhang Zielinski
""".split()

FILLER_WORDS = """
    about across answer apply basic before build careful chart check clear code compare concept course
    daily data design detail discuss early example exercise explain explore feedback field first group
    guide habit idea improve learn lesson measure method model new notebook open pattern plan practice
    problem project question read real report result review share simple skill small solve step study
    table team test through together tool topic useful weekly with work write
""".split()
