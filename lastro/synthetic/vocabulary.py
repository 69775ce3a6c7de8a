"""Table size ratios, sampling weights and word lists for synthetic data generation."""

from fractions import Fraction

# Rows per customer in each table; for transactions, rows per customer per day.
ACCOUNTS_PER_CUSTOMER = Fraction(6, 5)
CARDS_PER_CUSTOMER = Fraction(7, 5)
TRANSFERS_PER_CUSTOMER = Fraction(3, 5)
PURCHASES_PER_CUSTOMER = Fraction(4, 5)

# Sampling weights, in percent.
ACCOUNT_STATUS_WEIGHTS = {"ativa": 85, "inativa": 10, "encerrada": 5}
CARD_STATUS_WEIGHTS = {"ativo": 80, "bloqueado": 15, "cancelado": 5}
TRANSFER_STATUS_WEIGHTS = {"aprovada": 88, "recusada": 8, "pendente": 4}
PURCHASE_STATUS_WEIGHTS = {
    "aprovada": 82,
    "recusada": 10,
    "pendente": 4,
    "estornada": 4,
}
INSTALMENT_WEIGHTS = {1: 50, 2: 15, 3: 15, 6: 10, 12: 10}

# Overdraft and credit limits, in BRL.
OVERDRAFT_LIMITS = (0, 500, 1000, 2000, 5000)
CARD_LIMITS = (500, 1000, 2000, 3000, 5000, 10000, 15000)

# Brazil's states and its federal district.
STATES = "AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO".split()

# Components of synthetic names. The email domains are reserved and cannot receive mail.
FIRST_NAMES = """
    Alice Antônio Beatriz Bruno Camila Caio Débora Davi Elisa Enzo Flávia Fábio Giovana Gustavo
    Helena Heitor Isadora Ícaro Júlia João Larissa Lucas Marina Mateus Natália Otávio Paula Rafael
    Sofia Tiago Valéria Vinícius
""".split()
SURNAMES = """
    Almeida Araújo Barbosa Brandão Cardoso Conceição Duarte Esteves Falcão Freitas Gonçalves
    Guimarães Leite Lima Macedo Magalhães Nogueira Oliveira Peixoto Pires Queiroz Ramos Rezende
    Sampaio Santos Teixeira Valente Vieira
""".split()
EMAIL_DOMAINS = ("correio.example", "mensagem.example", "caixapostal.example")
CITY_PREFIXES = ("Alto", "Barra", "Campo", "Lagoa", "Monte", "Porto", "Serra", "Vila")
CITY_SUFFIXES = (
    "da Garça",
    "das Pedras",
    "do Ipê",
    "do Sabiá",
    "dos Ventos",
    "do Buriti",
)
MERCHANT_PREFIXES = ("Armazém", "Casa", "Comercial", "Empório", "Grupo", "Rede")
COMPANY_SUFFIXES = ("Ltda.", "ME", "S.A.", "e Filhos")
