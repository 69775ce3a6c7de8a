"""Categorical labels used by the feeds. A label's silver code is its 1-based position."""

ACCOUNT_TYPES = ("corrente", "poupança", "salário")
ACCOUNT_STATUSES = ("ativa", "inativa", "encerrada")
CARD_NETWORKS = ("Visa", "Mastercard", "Elo", "Hipercard")
CARD_STATUSES = ("ativo", "bloqueado", "cancelado")
CARD_MODES = ("crédito", "débito", "crédito e débito")
TRANSACTION_STATUSES = ("aprovada", "recusada", "pendente", "estornada")

# These are stored as strings in silver.
PURCHASE_MODES = ("crédito", "débito")
PIX_KEY_TYPES = ("CPF", "email", "telefone", "aleatoria")
PIX_DESCRIPTIONS = (
    "Pagamento",
    "Transferência",
    "Reembolso",
    "Aluguel",
    "Mensalidade",
    "Venda",
)
MERCHANT_CATEGORIES = (
    "supermercado",
    "restaurante",
    "posto_combustivel",
    "farmacia",
    "e-commerce",
    "vestuario",
    "eletronicos",
    "transporte",
    "saude",
    "educacao",
)
CHANNELS = ("pix", "cartao")

# Named constants for the codes and labels used in business rules.
STATUS_ACTIVE = 1
ACCOUNT_CLOSED = 3
CARD_BLOCKED, CARD_CANCELLED = 2, 3
APPROVED, DECLINED, PENDING = 1, 2, 3
CREDIT, DEBIT = PURCHASE_MODES
PIX_CHANNEL, CARD_CHANNEL = CHANNELS
RANDOM_PIX_KEY_TYPE = "aleatoria"
REFUND_DESCRIPTION = "Reembolso"
