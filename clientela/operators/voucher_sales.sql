-- Successful sales paid exactly with 'VOUCHER'.
SELECT * FROM vendas WHERE status = 'SUCESSO' AND tipoPagamento = 'VOUCHER'
